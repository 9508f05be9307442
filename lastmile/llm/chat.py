"""Conversations as training text.

A turn's content is a list of typed parts.  A visitor flattens them in order:
text is escaped and kept, an image, audio clip or document becomes a numbered
placeholder, and its reference and the number of tokens it will expand to are
recorded.  Turns follow each other as ``<|role|>``, a line break, the content
and ``</s>``.

Control strings inside a text get a backslash after their first character
(one more if they have some already), so no text can end its turn or pose as a
placeholder, and reading the output back gives every text as it was.  The loss
mask lists the spans of the assistant's text, in code points of the output.

Turns are ordered by number, then role and content; missing numbers come
first.  A null text or role reads as empty, a part of an unknown kind is
treated as a document, and a missing size counts as one unit.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What tokenisers read as control strings, after their first character.
CONTROL_REST = r"(?=\||/?s>|/?INST\])"
ESCAPABLE = re.compile(r"([<\[])(\\*)" + CONTROL_REST)
ESCAPED = re.compile(r"([<\[])\\(\\*)" + CONTROL_REST)
TURN = re.compile(r"<\|([^|]*)\|>\n(.*?)</s>\n", re.DOTALL)
PLACEHOLDER = re.compile(r"<\|(?:image|audio|document) \d+\|>")
ASSISTANT = "assistant"

PARTS = "array<struct<kind: string, text: string, ref: string, units: bigint>>"
FORMATTED = (
    "formatted string, loss array<struct<start: bigint, end: bigint>>, "
    "attachments array<struct<kind: string, ref: string, tokens: bigint>>"
)


def escape(text: str) -> str:
    return ESCAPABLE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


class ContentVisitor:
    """Flattens the parts of a conversation's turns.

    Tokens per unit: an image tile, a second of audio, a page.
    """

    IMAGE_TOKENS, AUDIO_TOKENS, DOCUMENT_TOKENS = 256, 25, 800

    def __init__(self):
        self.pieces: list[str] = []
        self.length = 0
        self.attachments: list[dict] = []
        self.loss: list[dict] = []

    def write(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)

    def visit(self, part: dict, learned: bool) -> None:
        method = {"text": self.visit_text, "image": self.visit_image, "audio": self.visit_audio}
        start = self.length
        method.get(part["kind"], self.visit_document)(part)
        if learned and part["kind"] == "text" and self.length > start:
            self.loss.append({"start": start, "end": self.length})

    def visit_text(self, part: dict) -> None:
        self.write(escape(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        self.attach("image", part, self.IMAGE_TOKENS)

    def visit_audio(self, part: dict) -> None:
        self.attach("audio", part, self.AUDIO_TOKENS)

    def visit_document(self, part: dict) -> None:
        self.attach("document", part, self.DOCUMENT_TOKENS)

    def attach(self, kind: str, part: dict, tokens: int) -> None:
        self.write(f"<|{kind} {len(self.attachments)}|>")
        units = 1 if part["units"] is None else part["units"]
        self.attachments.append({"kind": kind, "ref": part["ref"], "tokens": units * tokens})


def format_turns(turns: list[dict]) -> dict:
    """Output, loss mask and attachments of one conversation."""
    visitor = ContentVisitor()
    for turn in turns:
        role = (turn["role"] or "").replace("%", "%25").replace("|", "%7C")
        visitor.write(f"<|{role}|>\n")
        # Neighbouring texts are escaped as one: a control string must not
        # arise where they meet.
        parts: list[dict] = []
        for part in turn["parts"] or []:
            if parts and part["kind"] == parts[-1]["kind"] == "text":
                parts[-1] = {**part, "text": (parts[-1]["text"] or "") + (part["text"] or "")}
            else:
                parts.append(part)
        for part in parts:
            visitor.visit(part, turn["role"] == ASSISTANT)
        visitor.write("</s>\n")
    return {"formatted": "".join(visitor.pieces), "loss": visitor.loss, "attachments": visitor.attachments}


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of an output; placeholders are left out."""
    return [
        (unquote(role), "".join(unescape(text) for text in PLACEHOLDER.split(content)))
        for role, content in TURN.findall(formatted)
    ]


def read_loss(formatted: str, loss: list[dict]) -> str:
    """All text under the loss mask of an output."""
    return "".join(unescape(formatted[span["start"] : span["end"]]) for span in loss)


def text_part(text: Column) -> Column:
    """The content of a turn that is only text."""
    null = F.lit(None)
    part = F.struct(F.lit("text").alias("kind"), text.alias("text"), null.alias("ref"), null.alias("units"))
    return F.array(part).cast(PARTS)


def format_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", parts: str = "parts"
) -> DataFrame:
    """One row per conversation: its id, ``formatted``, ``loss`` and
    ``attachments``.  A conversation is one output text and is put together in
    one task; turns without a conversation id form one of their own."""

    @F.arrow_udf(FORMATTED)
    def formatted(turns: pa.Array) -> pa.Array:
        rows = [format_turns(one.as_py()) for one in turns]
        return pa.array(rows, pa.struct([
            ("formatted", pa.string()),
            ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            ("attachments", pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())]))),
        ]))

    given = F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(parts).alias("parts"))
    return (
        turns.groupBy(F.col(conversation).alias("conv_id"))
        .agg(F.sort_array(F.collect_list(given)).alias("turns"))
        .select("conv_id", formatted("turns").alias("made"))
        .select("conv_id", "made.*")
    )
