r"""Repair of conversations whose turns are missing, empty, repeated, cut off or given to the wrong speaker.

A repaired conversation is empty, or has an optional system turn followed by pairs of a
user's and an assistant's turn.  Every turn is kept (cost 0), given to the other
speaker (2) or deleted (3), and empty turns may be inserted anywhere (2).  Blank turns
and repeats must be deleted; a turn that stops in mid-sentence costs 1 more if it stays.
The repair is the cheapest one; of several, the one whose initials (``Delete``,
``Insert``, ``Keep``, ``Rerole``) come first in ASCII order.

What remains to be paid depends only on the turns still to come and on who spoke last:
a vector of one cost per state, computed from the end backwards.  Vectors are stored only
at checkpoints, about every square root of the longest conversation's turns.
Walking forward, each piece between two checkpoints recomputes its own vectors and
follows the edits that keep the cost tight.  Pieces are worked on in parallel: one is walked
from every state it may begin in, and the true one is picked once the pieces
before it are known.  So no task holds a whole conversation.

Turns are ordered by number (null first), then role, then text.  Null roles and texts count
as empty; a role counts by its initial, and one that is not ``s``, ``u`` or ``a`` can't be
kept.  Equal turns with one number are counted, not stored.  Rows without a ``conv_id``
belong to no conversation and are left out.  Other columns are ignored.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from atelier.session import checkpoint_root

#: Least number of turns between two checkpoints, as a power of two.
PIECE_BITS = 10

#: States by who spoke last: nobody, the system, the user, the assistant; the fifth can't be reached.
NOBODY, SYSTEM, USER, ASSISTANT, NEVER = range(5)
#: State after a turn written by the one speaker who may follow.
WRITTEN = (USER, USER, ASSISTANT, USER)
#: State after keeping a turn, by the initial of its role.
KEPT = {"s": (SYSTEM, NEVER, NEVER, NEVER), "u": (USER, USER, NEVER, USER), "a": (NEVER, NEVER, ASSISTANT, NEVER)}
SPEAKER = {USER: "user", ASSISTANT: "assistant"}
#: What each state still costs when no turn is left.
AT_END = (0, 4, 2, 0)
UNREACHABLE = 1 << 60

VECTORS = T.ArrayType(T.ArrayType(T.LongType()))
EDIT = T.StructType([T.StructField("at", T.IntegerType()), T.StructField("edit", T.StringType()), T.StructField("speaker", T.StringType())])
WALKS = T.ArrayType(T.StructType([T.StructField("after", T.IntegerType()), T.StructField("edits", T.ArrayType(EDIT))]))

FAULTS = ("", "truncated", "duplicate", "blank")
MUST_GO = 2


@lru_cache(maxsize=100_000)
def costs_before(initial: str, fault: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to go before a turn, from those after it."""
    costs = []
    for state in range(4):
        best = 3 + after[state]
        if fault < MUST_GO:
            kept = KEPT[initial][state] if initial in KEPT else NEVER
            best = min(best, 2 + fault + after[WRITTEN[state]], UNREACHABLE if kept == NEVER else fault + after[kept])
        costs.append(best)
    once = [WRITTEN[state] for state in range(4)]
    return tuple(min(costs[s], 2 + costs[once[s]], 4 + costs[once[once[s]]]) for s in range(4))


def costs_through(turns: list[tuple[str, int]], end: tuple[int, ...]) -> list[tuple[int, ...]]:
    """Costs to go before each turn of a piece and at its end."""
    costs = [end]
    for initial, fault in reversed(turns):
        least = min(costs[-1])
        # Equal differences recur all the time, so vectors are looked up without what they have in common.
        costs.append(tuple(least + c for c in costs_before(initial, fault, tuple(c - least for c in costs[-1]))))
    return costs[::-1]


def walk(turns: list[tuple[str, int]], end: tuple[int, ...], state: int, last: bool) -> tuple[int, list[tuple[int, str, str | None]]]:
    """State after a piece and its edits: the turn they stand at, the initial, and who speaks if that is new."""
    costs, edits = costs_through(turns, end), []
    for at, (initial, fault) in enumerate(turns):
        now, after = costs[at], costs[at + 1]
        while now[state] != 3 + after[state] and now[state] == 2 + now[WRITTEN[state]]:
            state = WRITTEN[state]
            edits.append((at, "I", SPEAKER[state]))
        if now[state] == 3 + after[state]:
            edits.append((at, "D", None))
            continue
        kept = KEPT[initial][state] if initial in KEPT else NEVER
        if kept != NEVER and now[state] == fault + after[kept]:
            state = kept
            edits.append((at, "K", None))
        else:
            state = WRITTEN[state]
            edits.append((at, "R", SPEAKER[state]))
    while last and AT_END[state]:
        state = WRITTEN[state]
        edits.append((len(turns) - 1, "I", SPEAKER[state]))
    return state, edits


def _ordered(conversations: DataFrame) -> DataFrame:
    """Distinct turns with their ``times``, a ``place`` that orders them, and their first fault."""
    columns = ["conv_id", "turn", "role", "text"]
    turns = conversations.where("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )
    order = ["conv_id", F.asc_nulls_first("turn"), "role"]
    placed = (
        turns.groupBy(*columns).agg(F.count(F.lit(1)).alias("times"))
        .repartitionByRange(*order, F.substring("text", 1, 64))
        .sortWithinPartitions(*order, "text")
        .withColumn("place", F.monotonically_increasing_id())
        .checkpoint()
    )
    firsts = placed.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    ends_well, blank = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    fault = F.when(blank, 3).when(F.col("first").isNull(), 2).when(~ends_well, 1).otherwise(0)
    return placed.join(firsts, "place", "left").select("place", *columns, "times", fault.alias("fault"))


def _turns_of(piece: list[dict]) -> list[tuple[str, int]]:
    return [(t["initial"], t["fault"]) for t in piece]


@F.arrow_udf(VECTORS)
def piece_costs(pieces: pa.Array) -> pa.Array:
    """Least cost of each piece from every state to every state."""
    unit = [tuple(0 if i == j else UNREACHABLE for j in range(4)) for i in range(4)]
    columns = ([costs_through(_turns_of(p), end)[0] for end in unit] for p in pieces.to_pylist())
    return pa.array([[list(row) for row in zip(*c)] for c in columns], pa.list_(pa.list_(pa.int64())))


@F.arrow_udf(VECTORS)
def checkpoints(conversations: pa.Array) -> pa.Array:
    """The vector stored at the end of each piece, from the costs of all pieces of a conversation."""
    found = []
    for pieces in conversations.to_pylist():
        ends = [list(AT_END)]
        for costs in reversed(pieces[1:]):
            ends.append([min(c + e for c, e in zip(row, ends[-1])) for row in costs])
        found.append(ends[::-1])
    return pa.array(found, pa.list_(pa.list_(pa.int64())))


@F.arrow_udf(WALKS)
def walks(pieces: pa.Array, ends: pa.Array, number: pa.Array, last: pa.Array) -> pa.Array:
    """Each piece walked from every state it may begin in; a conversation begins with nobody."""
    found = []
    for piece, end, i, final in zip(*[column.to_pylist() for column in (pieces, ends, number, last)]):
        walked = [walk(_turns_of(piece), tuple(end), state, final) for state in range(1 if i == 0 else 4)]
        found.append([{"after": s, "edits": [dict(zip(("at", "edit", "speaker"), e)) for e in edits]} for s, edits in walked])
    return pa.array(found, to_arrow_type(WALKS))


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def beginnings(conversations: pa.Array) -> pa.Array:
    """State in which each piece begins, from where each one leads."""
    found = []
    for pieces in conversations.to_pylist():
        states = [NOBODY]
        for after in pieces[:-1]:
            states.append(after[states[-1]])
        found.append(states)
    return pa.array(found, pa.list_(pa.int32()))


def _per_piece(pieces: DataFrame, value: Column, answer, name: str) -> DataFrame:
    """Hand a value of every piece, in order, to ``answer``, and give each piece its part of the answer."""
    listed = pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("piece", value.alias("value")))).alias("all"))
    return listed.select("conv_id", F.posexplode(F.arrays_zip(F.col("all.piece").alias("piece"), answer(F.col("all.value")).alias(name))).alias("number", "part"), F.size("all").alias("pieces")).select(
        "conv_id", "number", (F.col("number") == F.col("pieces") - 1).alias("last"), "part.piece", f"part.{name}"
    )


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The edits that repair conversations (``conv_id, turn, role, text``), one row for each.

    ``place`` and ``step`` order a conversation's edits.  ``edit`` is the initial of what is done; ``role`` and
    ``text`` are what the repaired conversation says there, and of no meaning where the turn is deleted.
    ``turn``, ``was`` and ``fault`` describe the turn as it came, and ``copies`` more turns equal to it follow, which
    are all deleted; all four are null for an insertion.
    """
    checkpoint_root(conversations.sparkSession)
    turns = _ordered(conversations).checkpoint()
    longest = turns.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    bits = max(PIECE_BITS, (longest.bit_length() + 1) // 2)
    coded = F.struct("place", F.substring("role", 1, 1).alias("initial"), "fault")
    pieces = turns.groupBy("conv_id", F.shiftright("place", bits).alias("piece")).agg(F.array_sort(F.collect_list(coded)).alias("turns")).checkpoint()
    stored = _per_piece(pieces, piece_costs("turns"), checkpoints, "end")
    walked = pieces.join(stored, ["conv_id", "piece"]).withColumn("walks", walks("turns", "end", "number", "last")).checkpoint()
    begun = _per_piece(walked, F.col("walks.after"), beginnings, "state").select("conv_id", "piece", "state")
    chosen = walked.join(begun, ["conv_id", "piece"]).select("turns", F.posexplode(F.col("walks")[F.col("state")]["edits"]).alias("step", "done"))
    edits = chosen.select(F.col("turns.place")[F.col("done.at")].alias("place"), "step", "done.edit", "done.speaker")
    inserted = F.col("edit") == "I"
    of_turn = lambda column: F.when(~inserted, F.col(column))
    named = turns.withColumns({"copies": F.col("times") - 1, "name": F.element_at(F.array(*map(F.lit, FAULTS)), F.col("fault") + 1)})
    return edits.join(named, "place").select(
        "conv_id", "place", "step", "edit", F.coalesce("speaker", "role").alias("role"), F.when(inserted, "").otherwise(F.col("text")).alias("text"),
        of_turn("turn").alias("turn"), of_turn("role").alias("was"), of_turn("copies").alias("copies"), of_turn("name").alias("fault"),
    )


SUMMARY = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"
SUMMARY_ARROW = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (part.split() for part in SUMMARY.split(", "))])
COSTS = {"K": 0, "R": 2, "I": 2, "D": 3}


class Summary:
    """What one conversation's edits add up to, taken in order."""

    def __init__(self, conv_id: int):
        self.counts = dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], 0)
        self.conv_id, self.audit, self.hash, self.begun = conv_id, [], sha256(), False
        self.turn = self.initial = None

    def add(self, edit: str, role: str, text: str, turn: int | None, was: str | None, copies: int | None, fault: str | None) -> None:
        counts, copies = self.counts, copies or 0
        self.audit.append(edit + "D" * copies)
        counts["cost"] += COSTS[edit] + 3 * copies + (fault == "truncated" and edit != "D")
        if edit != "D":
            self.hash.update(f"{'\n' * self.begun}{role}:{text}".encode())
            self.begun = True
        if was is None:
            return
        if fault:
            counts[fault] += 1
        counts["blank" if fault == "blank" else "duplicate"] += copies
        counts["illegal"] += copies + (self.initial is not None and self.initial + was[:1] not in ("su", "ua", "au"))
        if turn is not None:
            counts["gaps"] += max(0, turn - self.turn - 1) if self.turn is not None else 0
            self.turn = turn
        self.initial = was[:1]

    def row(self) -> dict:
        return {"conv_id": self.conv_id, **self.counts, "audit": "".join(self.audit), "repaired_sha256": self.hash.hexdigest()}


def summarise(edits: DataFrame) -> DataFrame:
    """Faults, cost, edits and a hash of the repaired text of each conversation.

    ``gaps`` counts turn numbers that are missing between the first and the last, and ``illegal`` neighbours whose
    roles can't follow each other.  A hash reads its text in order, so one task reads each conversation, a batch at a time.
    """
    columns = ["edit", "role", "text", "turn", "was", "copies", "fault"]

    def summed(batches):
        current = None
        for batch in batches:
            done = []
            for conv_id, *edit in zip(*[batch.column(c).to_pylist() for c in ["conv_id", *columns]]):
                if current is None or current.conv_id != conv_id:
                    if current is not None:
                        done.append(current.row())
                    current = Summary(conv_id)
                current.add(*edit)
            if done:
                yield pa.RecordBatch.from_pylist(done, SUMMARY_ARROW)
        if current is not None:
            yield pa.RecordBatch.from_pylist([current.row()], SUMMARY_ARROW)

    return edits.select("conv_id", "place", "step", *columns).repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").mapInArrow(summed, SUMMARY)

