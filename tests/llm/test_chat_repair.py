"""Conversation repair against trying all sequences of edits."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from lastmile.llm import chat_repair

NAMES = {"u": "user", "a": "assistant", "s": "system"}


def faults(turns):
    """First fault of each (role, text)."""
    out = []
    for at, (role, text) in enumerate(turns):
        seen = re.sub(r"[ \t-\r]+\Z", "", text)
        if not seen:
            out.append("blank")
        elif (role, text) in turns[:at]:
            out.append("duplicate")
        else:
            out.append(None if seen[-1] in ".!?" else "truncated")
    return out


def every_repair(turns, most_inserts):
    """(cost, audit, repaired turns) of every sequence of edits that gives a
    well-formed conversation."""
    marks = faults(turns)

    def go(at, inserts, cost, audit, out):
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in out)):
            yield cost, audit, out
        if inserts:
            for role in ("user", "assistant"):
                yield from go(at, inserts - 1, cost + 5, audit + "I", [*out, (role, "")])
        if at < len(turns):
            role, text = turns[at]
            yield from go(at + 1, inserts, cost + 2, audit + "D", out)
            if marks[at] not in ("blank", "duplicate"):
                more = 5 if marks[at] else 0
                yield from go(at + 1, inserts, cost + more, audit + "K", [*out, (role, text)])
                for new in ("user", "assistant"):
                    yield from go(at + 1, inserts, cost + more + 1, audit + "R", [*out, (new, text)])

    return min(go(0, most_inserts, 0, "", []))


def made_up(seed):
    """A made-up conversation with faults, as (turn, role, text)."""
    rng = random.Random(seed)
    roles = ["user", "assistant", "system", " ", "tool"]
    texts = ["ok.", "yes! \n", "why?", "cut off", "", " \t", "so"]
    n = rng.randrange(6)
    turns = sorted(rng.choice([None, *range(9)]) or 0 for _ in range(n))
    return [(t, rng.choices(roles, [6, 6, 2, 1, 1])[0], rng.choices(texts, [5, 4, 4, 2, 1, 1, 1])[0] + "." * rng.randrange(3)) for t in turns]


@pytest.mark.parametrize("segment", [2, 512])
def test_repairs_are_the_cheapest_with_the_least_audit(spark, segment):
    conversations = {i: sorted(made_up(i), key=lambda r: (r[0], r[1], r[2])) for i in range(150)}
    rows = [(i, *turn, "x") for i, turns in conversations.items() for turn in turns]
    random.Random(0).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, fault string")
    report, repaired = chat_repair.repair(table, segment)
    got = {r["conv_id"]: r for r in report.collect()}
    digests = {r["conv_id"]: r["sha256"] for r in chat_repair.turns_sha256(repaired).collect()}
    assert set(got) == set(digests) == {i for i, turns in conversations.items() if turns}
    for i in got:
        turns = [(role, text) for _, role, text in conversations[i]]
        numbers, marks = {t for t, _, _ in conversations[i]}, faults(turns)
        cost, audit, out = every_repair(turns, 2)
        pairs = [a[0][0] + b[0][0] for a, b in zip(turns, turns[1:])]
        want = (
            i, max(numbers) - min(numbers) + 1 - len(numbers), *(marks.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
        )
        assert tuple(got[i]) == want, turns
        assert digests[i] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()


def test_missing_values_and_long_conversations(spark):
    rows = [(1, None, None, None), (1, None, "user", "x."), (1, 4, "assistant", "y" * 100_000 + "."), (1, 6, None, "z.")]
    rows += [(2, t, "user" if t % 2 else "assistant", f"{t}.") for t in range(1, 2001)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    report, repaired = chat_repair.repair(table)
    assert {tuple(r) for r in report.collect()} == {(1, 1, 1, 0, 0, 2, 4, "DKKD"), (2, 0, 0, 0, 0, 0, 0, "K" * 2000)}
    turns = [t for r in repaired.where("conv_id = 2").orderBy("segment").collect() for t in r["turns"]]
    assert [(t["role"], t["text"]) for t in turns] == [r[2:] for r in rows[4:]]
    report, repaired = chat_repair.repair(table.where(F.lit(False)))
    assert report.count() == chat_repair.turns_sha256(repaired).count() == 0
