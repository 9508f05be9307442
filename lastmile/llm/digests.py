"""Checksums of token ids, to compare encodings without moving them."""

from __future__ import annotations

import hashlib
import zlib

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastmile.llm.chunk_table import packed_ids


@F.arrow_udf(T.StringType())
def ids_sha256(lists: pa.Array) -> pa.Array:
    """SHA-256 of the ids as little-endian 32-bit integers."""
    return pa.array([hashlib.sha256(ids.tobytes()).hexdigest() for ids in packed_ids(lists)], pa.string())


@F.arrow_udf(T.LongType())
def ids_crc32(lists: pa.Array) -> pa.Array:
    """CRC-32 of the ids as little-endian 32-bit integers."""
    return pa.array([zlib.crc32(ids.tobytes()) for ids in packed_ids(lists)], pa.int64())
