"""Repaired conversations equal a search over all repairs, however they are cut into pieces."""

import random
import re
from hashlib import sha256
from heapq import heappop, heappush

import pytest

from atelier.llm import repair

VALID = re.compile(r"(s?(ua)+)?")


def first_faults(turns):
    seen, faults = set(), []
    for role, text in turns:
        if not text.strip(" \t\n\v\f\r"):
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append("" if text.rstrip(" \t\n\v\f\r")[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def plain_repair(turns):
    """Cheapest edits by trying all of them in the order of their cost and initials."""
    faults, queue = first_faults(turns), [(0, "", 0, ())]
    while queue:
        cost, audit, at, out = heappop(queue)
        if at == len(turns) and VALID.fullmatch("".join(role[:1] or "-" for role, _ in out)):
            return cost, audit, out
        if not re.fullmatch(r"s?(ua)*u?", "".join(role[:1] or "-" for role, _ in out)) or cost > 3 * len(turns):
            continue
        for role in ("user", "assistant"):
            heappush(queue, (cost + 2, audit + "I", at, (*out, (role, ""))))
        if at < len(turns):
            role, text = turns[at]
            heappush(queue, (cost + 3, audit + "D", at + 1, out))
            if faults[at] not in ("blank", "duplicate"):
                more = faults[at] == "truncated"
                heappush(queue, (cost + more, audit + "K", at + 1, (*out, (role, text))))
                for other in ("user", "assistant"):
                    heappush(queue, (cost + 2 + more, audit + "R", at + 1, (*out, (other, text))))


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", (r[2] or "").encode()))
    turns = [(role or "", text or "") for _, role, text in rows]
    cost, audit, out = plain_repair(turns)
    faults, numbers = first_faults(turns), [n for n, *_ in rows if n is not None]
    initials = [role[:1] for role, _ in turns]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": audit, "repaired_sha256": sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest(),
    }


def made_up_conversations():
    # Invented turns with every fault, in odd orders.
    rng = random.Random(11)
    texts = ["Yes.", "No!", "Why?", "cut off", "", "  \n", None, "é. ", "Yes. "]
    roles = ["user", "assistant"] * 4 + ["system", None, "tool", " "]
    found = {}
    for conv in range(150):
        rows = [(rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 7))]
        found[conv] = rows + rows[:1] * rng.randrange(3)
    return found


@pytest.mark.parametrize("bits", [10, 1])
def test_repairs_equal_a_search_over_all_edits(spark, monkeypatch, bits):
    monkeypatch.setattr(repair, "PIECE_BITS", bits)
    made_up = made_up_conversations()
    frame = spark.createDataFrame(
        [(c, *r, "x") for c, rows in made_up.items() for r in rows] + [(None, 1, "user", "a", "x")],
        "conv_id bigint, turn bigint, role string, text string, fault string",
    )
    found = {r.conv_id: r.asDict() for r in repair.summarise(repair.repair_conversations(frame)).collect()}
    assert found == {c: {"conv_id": c, **expected(rows)} for c, rows in made_up.items()}


def test_long_conversation_and_empty_table(spark):
    # A made-up conversation of 5,001 turns, the last one long and sent 3,000 times.
    turns = spark.range(5000).selectExpr("1L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Turn ', id, '.') as text")
    copies = spark.range(3000).selectExpr("1L as conv_id", "5000L as turn", "'user' as role", "concat(repeat('word ', 30000), '.') as text")
    found = repair.summarise(repair.repair_conversations(turns.unionByName(copies))).first()
    assert found.audit == "K" * 5001 + "D" * 2999 + "I"
    assert (found.duplicate, found.illegal, found.gaps) == (2999, 2999, 0)
    assert repair.summarise(repair.repair_conversations(turns.limit(0))).count() == 0
