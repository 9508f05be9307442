"""Cheapest repair of the turn structure of conversations.

A well-formed conversation is empty or has an optional system turn followed by
pairs of a user and an assistant turn.  Turns are kept, given another role,
deleted, or inserted with empty text; each edit has a price.  All ways to edit
a conversation form a lattice whose nodes are (turns used so far, last role),
and the repair is a cheapest path through it.  Two searches run from both ends,
each with its own heap, until no cheaper path can be missing.  Of all crossings
with the least total, the one with the least audit is taken: the initials of
the edits in order (D, I, K, R).

Long conversations are cut into segments of ``SEGMENT`` turns.  A segment is
solved between all pairs of roles at its borders and the segments are then put
together, which gives the same answer, since equally cheap audits of the same
turns are never the beginning of one another.

Turns are ordered by ``turn`` (null first), then by role and text.  A null role or text
reads as one space.  An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from lastmile.operators.checkpoints import kept

SEGMENT = 512
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

# Last role of a repaired conversation, "" at its start, with the roles that
# may follow.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

# How a turn enters the search: two characters, its role's initial ("-" if it
# fits nowhere) and its fault ("x" must go, "t" truncated, "." none).
Node = tuple[int, str]
Step = tuple[int, str, Node]


def _steps_on(codes: str, node: Node) -> Iterator[Step]:
    """Cost, edit and next node of every edit at a node."""
    at, last = node
    for role in FOLLOWS[last]:
        if role != "s":
            yield INSERT, "I", (at, role)
    if 2 * at < len(codes):
        initial, fault = codes[2 * at : 2 * at + 2]
        yield DELETE, "D", (at + 1, last)
        if fault != "x":
            cost = TRUNCATED if fault == "t" else 0
            for role in FOLLOWS[last]:
                if role == initial:
                    yield cost, "K", (at + 1, role)
                if role != "s":
                    yield cost + REROLE, "R", (at + 1, role)


def _steps_back(codes: str, node: Node) -> Iterator[Step]:
    """The same edits seen from the node they lead to."""
    at, last = node
    before = [r for r, following in FOLLOWS.items() if last in following] if last else []
    if last in ROLES:
        yield from ((INSERT, "I", (at, r)) for r in before)
    if at:
        initial, fault = codes[2 * at - 2 : 2 * at]
        yield DELETE, "D", (at - 1, last)
        if fault != "x":
            cost = TRUNCATED if fault == "t" else 0
            if last == initial:
                yield from ((cost, "K", (at - 1, r)) for r in before)
            if last in ROLES:
                yield from ((cost + REROLE, "R", (at - 1, r)) for r in before)


@lru_cache(maxsize=20_000)
def cheapest(codes: str, start: str, end: str) -> tuple[int, str] | None:
    """Least cost and audit of the edits that lead from role to role over all
    turns; None if there are none."""
    source, target = (0, start), (len(codes) // 2, end)
    # Entries are ordered by cost, then by turns used, so that all paths to a
    # node are known before it is settled: keeping a turn can be free.
    heaps: list[list] = [[(0, 0, "", source)], [(0, 0, "", target)]]
    settled: list[dict[Node, tuple[int, str]]] = [{}, {}]
    best: tuple[int, str] | None = None
    while heaps[0] and heaps[1]:
        if best and heaps[0][0][0] + heaps[1][0][0] > best[0]:
            break
        side = 0 if heaps[0][0][0] <= heaps[1][0][0] else 1
        cost, used, audit, node = heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side][node] = cost, audit
        if node in settled[1 - side]:
            other_cost, other = settled[1 - side][node]
            crossing = cost + other_cost, other + audit if side else audit + other
            best = min(best, crossing) if best else crossing
        for more, edit, following in (_steps_back if side else _steps_on)(codes, node):
            if following not in settled[side]:
                turns = used + (following[0] != node[0])
                heappush(heaps[side], (cost + more, turns, edit + audit if side else audit + edit, following))
            if following in settled[1 - side]:
                other_cost, other = settled[1 - side][following]
                crossing = cost + more + other_cost, other + edit + audit if side else audit + edit + other
                best = min(best, crossing) if best else crossing
    return best


def cheapest_of_segments(segments: list[str]) -> tuple[int, list[str]]:
    """Least cost of a whole conversation, and the audit of each segment."""
    found: dict[str, tuple[int, str, list[str]]] = {"": (0, "", [])}
    for number, codes in enumerate(segments, 1):
        ends = ENDS if number == len(segments) else FOLLOWS
        reached: dict[str, tuple[int, str, list[str]]] = {}
        for end in ends:
            ways = []
            for start, (cost, audit, parts) in found.items():
                if way := cheapest(codes, start, end):
                    ways.append((cost + way[0], audit + way[1], [*parts, way[1]]))
            if ways:
                reached[end] = min(ways)
        found = reached
    cost, _, parts = min(found.values())
    return cost, parts


def repaired_turns(turns: list[dict], audit: str, length: int) -> list[dict]:
    """The turns that an audit makes of the given ones.

    ``length`` is the number of repaired turns from here to the conversation's
    end.  Its last turn is the assistant's, the one before the user's and so on.
    """
    rows, out, left = iter(turns), [], length
    for edit in audit:
        row = {"role": None, "text": ""} if edit == "I" else next(rows)
        if edit == "D":
            continue
        role = row["role"] if edit == "K" else ROLES["u" if left % 2 == 0 else "a"]
        out.append({"role": role, "text": row["text"]})
        left -= 1
    return out


def with_faults(turns: DataFrame) -> DataFrame:
    """Marks the first fault of every turn.

    Adds ``place`` (from 0 in each conversation) and ``fault``: ``blank``,
    ``duplicate`` (role and text occurred before), ``truncated`` (no full stop,
    exclamation or question mark at the end) or null.
    """
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    order = [F.asc_nulls_first("turn"), "role", "text"]
    digest = F.sha2("text", 256)
    place = F.row_number().over(W.partitionBy("conv_id").orderBy(*order)) - 1
    seen = F.row_number().over(W.partitionBy("conv_id", "role", digest).orderBy("place")) > 1
    fault = (
        F.when(~F.col("text").rlike(r"[^ \t-\r]"), "blank")
        .when(seen, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][ \t-\r]*\z"), "truncated")
    )
    return rows.withColumn("place", place).withColumn("fault", fault)


def repair(turns: DataFrame, segment: int = SEGMENT) -> tuple[DataFrame, DataFrame]:
    """The repair of every conversation (``conv_id``, ``turn``, ``role``, ``text``).

    Returns two tables.  The first has one row per conversation: ``gaps``
    (missing turn numbers), ``blank``, ``duplicate``, ``truncated`` (turns by
    fault), ``illegal`` (neighbours whose roles may not follow each other),
    ``cost`` and ``audit``.  The second has the repaired turns: ``conv_id``,
    ``segment`` and ``turns``, a list of ``role`` and ``text``.
    """
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("-")
    must_go = F.col("fault").isin("blank", "duplicate")
    code = F.concat(known, F.when(must_go, "x").when(F.col("fault") == "truncated", "t").otherwise("."))
    in_order = W.partitionBy("conv_id").orderBy("place")
    follows = F.concat(F.lag(initial).over(in_order), initial)
    marked = with_faults(turns).withColumns(
        {
            "illegal": ~follows.isin("su", "ua", "au"),
            "numbered": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(in_order)),
        }
    )
    listed = F.array_sort(F.collect_list(F.struct("place", "role", "text", code.alias("code"))))
    segments = kept(
        marked.groupBy("conv_id", F.floor(F.col("place") / segment).alias("segment")).agg(
            listed.alias("turns"),
            F.min("turn").alias("first"),
            F.max("turn").alias("last"),
            F.count_if("numbered").alias("numbers"),
            *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
            F.count_if("illegal").alias("illegal"),
        )
    )

    @F.arrow_udf("cost bigint, audits array<string>")
    def solved(codes: pa.Array) -> pa.Array:
        costs, audits = zip(*map(cheapest_of_segments, codes.to_pylist())) if len(codes) else ((), ())
        columns = [pa.array(costs, pa.int64()), pa.array(audits, pa.list_(pa.string()))]
        return pa.StructArray.from_arrays(columns, ["cost", "audits"])

    gaps = F.max("last") - F.min("first") + 1 - F.sum("numbers")
    ordered = F.array_sort(F.collect_list(F.struct("segment", F.array_join("turns.code", "").alias("code"))))
    whole = segments.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).alias("gaps"),
        *(F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated", "illegal")),
        ordered["code"].alias("codes"),
    )
    audits = kept(whole.withColumn("solved", solved("codes")).select("*", "solved.*").drop("solved", "codes"))
    report = audits.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", F.array_join("audits", "").alias("audit")
    )

    @F.arrow_udf("array<struct<role: string, text: string>>")
    def edited(turns: pa.Array, audits: pa.Array, lengths: pa.Array) -> pa.Array:
        rows = zip(*(c.to_pylist() for c in (turns, audits, lengths)))
        return pa.array([repaired_turns(*r) for r in rows], pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))

    # Turns of the repaired conversation from each segment on: they are as many
    # as the edits that do not delete.
    parts = audits.select("conv_id", F.posexplode("audits").alias("segment", "audit"))
    onwards = W.partitionBy("conv_id").orderBy(F.desc("segment"))
    parts = parts.withColumn("length", F.sum(F.length(F.translate("audit", "D", ""))).over(onwards))
    texts = segments.select("conv_id", "segment", F.col("turns").alias("found")).join(parts, ["conv_id", "segment"])
    shown = F.transform("found", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return report, texts.select("conv_id", "segment", edited(shown, "audit", "length").alias("turns"))


def turns_sha256(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and the digest of its repaired turns as lines ``role:text``,
    taken segment by segment."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, digest = None, None
        done: tuple[list, list] = ([], [])
        for batch in batches:
            for conv_id, turns in zip(batch["conv_id"].to_pylist(), batch["turns"]):
                if digest is None or conv_id != conversation:
                    if digest:
                        done[0].append(conversation)
                        done[1].append(digest.hexdigest())
                    conversation, digest, between = conv_id, hashlib.sha256(), ""
                for turn in turns.as_py():
                    digest.update(f"{between}{turn['role']}:{turn['text']}".encode())
                    between = "\n"
            yield pa.RecordBatch.from_arrays([pa.array(done[0], pa.int64()), pa.array(done[1], pa.string())], ["conv_id", "sha256"])
            done = ([], [])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([conversation], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "segment")
    return ordered.select("conv_id", "turns").mapInArrow(digests, "conv_id bigint, sha256 string")
