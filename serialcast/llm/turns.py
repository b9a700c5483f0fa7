"""Repair the structure of conversations with the fewest changes.

A repaired conversation may start with a system turn and then alternates between user
and assistant, ending with the assistant. Turns can be kept, given another role or
deleted, and empty ones inserted, each at a price. Blank turns and repeated ones must go.

What can follow what is a small graph: how many turns are dealt with, and what the last
one left was. An auction finds the cheapest way through it. Every node has a price, and
a path grows from a node to the neighbour that is cheapest including its price. If even
that costs more than the node's own price, the node's price rises and the path shrinks by
it. Nodes are taken from the end of the conversation. What follows has its final prices
by then, so each path is short. In the end every price is the cost of the way from there, and
the arcs without slack are the cheapest repairs; the first in ASCII order is taken.

The graph needs two characters of each turn. Texts are never gathered: they are ordered
by range, so that one very long conversation lies in many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from serialcast.llm.frames import stored
from serialcast.operators.ranking import global_running_sum

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
PIECE = 4096
COUNTS = ["blank", "duplicate", "truncated", "illegal", "cost"]

# What the last turn was: none yet, system, user or assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {
    "s": (_SYSTEM, None, None, None),
    "u": (_USER, _USER, None, _USER),
    "a": (None, None, _ASSISTANT, None),
}
_WANTED = "uuau"
_ROLES = {"u": "user", "a": "assistant"}
_LEGAL = {"su", "ua", "au"}


class Repair:
    """The cheapest repair of one conversation, given as two characters a turn.

    The first is the initial of the role, the second what is wrong with the turn:
    ``b`` blank, ``d`` duplicate, ``t`` truncated or ``.`` nothing.
    """

    def __init__(self, marks: str):
        self.initials, self.faults = marks[::2], marks[1::2]
        self.end = 4 * len(self.initials) + 4
        self.prices = [0] * (self.end + 1)
        self._final = [False] * self.end + [True]
        for turn in reversed(range(len(self.initials) + 1)):
            # No way from here is cheaper than the cheapest one from the next turn on.
            self.prices[4 * turn : 4 * turn + 4] = [min(self.prices[4 * turn + 4 : 4 * turn + 8])] * 4
            for node in range(4 * turn, 4 * turn + 4):
                if not self._final[node]:
                    self._settle(node)
        self.cost = self.prices[_START]

    def arcs(self, node: int) -> list[tuple[str, int, int]]:
        """Edit, cost and next node, in ASCII order of the edits; ending comes first."""
        turn, last = divmod(node, 4)
        wanted = _WANTED[last]
        insert = (INSERT, INSERT_COST, 4 * turn + _NEXT[wanted][last])
        if turn == len(self.initials):
            return [("", 0, self.end), insert] if last in (_START, _ASSISTANT) else [insert]
        found = [(DELETE, DELETE_COST, node + 4), insert]
        if self.faults[turn] in "bd":
            return found
        extra = TRUNCATED_COST if self.faults[turn] == "t" else 0
        follows = _NEXT.get(self.initials[turn], (None,) * 4)[last]
        if follows is not None:
            found.append((KEEP, extra, 4 * turn + 4 + follows))
        found.append((REROLE, REROLE_COST + extra, 4 * turn + 4 + _NEXT[wanted][last]))
        return found

    def _settle(self, origin: int) -> None:
        prices, path = self.prices, [origin]
        while True:
            node = path[-1]
            best, after = min((cost + prices[to], to) for _, cost, to in self.arcs(node))
            if prices[node] < best:
                prices[node] = best
                if len(path) > 1:
                    path.pop()
            elif self._final[after]:
                for node in path:
                    self._final[node] = True
                return
            else:
                path.append(after)

    def edits(self) -> Iterator[tuple[str, int, str | None]]:
        """The edits in order: letter, number of the turn, and the role that it sets."""
        node = _START
        while True:
            for edit, cost, after in self.arcs(node):
                if self.prices[node] == cost + self.prices[after]:
                    break
            if after == self.end:
                return
            yield edit, node // 4, _ROLES[_WANTED[node % 4]] if edit in (INSERT, REROLE) else None
            node = after


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kept = pa.list_(pa.struct([("seq", pa.int64()), ("place", pa.int64()), ("role", pa.string())]))
    types = [*[pa.int64()] * len(COUNTS), pa.string(), kept]
    for batch in batches:
        rows = []
        for start, marks in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            repair = Repair(marks)
            edits = list(repair.edits())
            pairs = zip(repair.initials, repair.initials[1:])
            left = [
                {"seq": seq, "place": None if edit == INSERT else start + turn, "role": role}
                for seq, (edit, turn, role) in enumerate(edits)
                if edit != DELETE
            ]
            faults = [repair.faults.count(c) for c in "bdt"]
            illegal = sum(a + b not in _LEGAL for a, b in pairs)
            rows.append((*faults, illegal, repair.cost, "".join(edit for edit, _, _ in edits), left))
        columns = zip(*rows, strict=True) if rows else [[]] * len(types)
        arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["conv_id", *COUNTS, "audit", "kept"])


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Each different turn once: conv_id, turn, role, text, ``place`` among all rows, and ``marks``.

    ``marks`` has two characters for each copy of the turn (see :class:`Repair`).
    Conversations are sorted by turn, NULL first, then by role and a digest of the text.
    """
    different = turns.where(F.col("conv_id").isNotNull()).groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    last = F.regexp_extract(F.coalesce("text", F.lit("")), r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("?")
    fault = (
        F.when(last == "", "b").when(F.col("_number") > 1, "d").when(~last.isin(".", "!", "?"), "t").otherwise(".")
    )
    again = F.concat(initial, F.when(last == "", "b").otherwise("d"))
    marks = F.concat(initial, fault, F.repeat(again, (F.col("copies") - 1).cast("int")))
    marked = different.withColumn("_number", F.row_number().over(same)).withColumn("marks", marks).drop("_number")
    marked = stored(marked.withColumn("_digest", F.sha2(F.col("text").cast("binary"), 256)), "marked-turns")
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "_digest"]
    placed = global_running_sum(marked, order, "copies", "_upto")
    return placed.withColumn("place", F.col("_upto") - F.col("copies")).drop("_upto", "copies", "_digest")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report of each conversation, and the repaired turns.

    ``turns`` has conv_id, turn, role and text; other columns are ignored, as are rows
    without a conv_id. NULL texts are blank, and a NULL role is none of the three. The report
    has, per conv_id: ``gaps`` in the turn numbers; how many turns are ``blank``,
    ``duplicate`` or ``truncated``, each counted once; ``illegal`` neighbours; the ``cost``
    of the repair; and ``audit``, a letter for each edit (D delete, I insert, K keep, R
    change the role). The turns have conv_id, ``seq`` (ascending), role and text.
    """
    placed = stored(ordered_turns(turns), "ordered-turns")
    joined = F.array_join(F.sort_array(F.collect_list(F.struct("place", "marks")))["marks"], "")
    pieces = placed.groupBy("conv_id", F.floor(F.col("place") / PIECE)).agg(F.min("place").alias("place"), joined.alias("marks"))
    whole = pieces.groupBy("conv_id").agg(F.min("place").alias("start"), joined.alias("marks"))
    counts = ", ".join(f"{c} long" for c in COUNTS)
    conv_id = placed.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {conv_id}, {counts}, audit string, kept array<struct<seq: long, place: long, role: string>>"
    repaired = stored(whole.mapInArrow(_repaired, schema), "repairs")
    numbers = placed.where(F.col("turn").isNotNull()).groupBy("conv_id", "turn").agg(F.lit(1).alias("_one")).groupBy("conv_id")
    gaps = numbers.agg((F.max("turn") - F.min("turn") + 1 - F.count("*")).alias("gaps"))
    report = repaired.drop("kept").join(gaps, "conv_id", "left").select(
        "conv_id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), *COUNTS, "audit"
    )
    left = repaired.select("conv_id", F.inline("kept")).withColumnRenamed("role", "_role")
    new = left.where(F.col("place").isNull()).select("conv_id", "seq", F.col("_role").alias("role"), F.lit("").alias("text"))
    old = left.join(placed.select("place", "role", "text"), "place").select(
        "conv_id", "seq", F.coalesce("_role", "role").alias("role"), "text"
    )
    return report, old.union(new)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of its lines ``role:text``, in order of ``seq``.

    Turns stream through, so no conversation is held whole.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            ids, digests = [], []
            for conv_id, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if state is not None and conv_id == current:
                    state.update(b"\n")
                else:
                    if state is not None:
                        ids.append(current)
                        digests.append(state.hexdigest())
                    current, state = conv_id, sha256()
                state.update(line.encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field(0).type), pa.array(digests, pa.string())], ["conv_id", "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch.schema.field(0).type), pa.array([state.hexdigest()])], ["conv_id", "sha256"])

    line = F.concat(F.coalesce("role", F.lit("")), F.lit(":"), F.coalesce("text", F.lit("")))
    lines = turns.repartition("conv_id").sortWithinPartitions("conv_id", "seq").select("conv_id", line.alias("line"))
    return lines.mapInArrow(work, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report of every conv_id in ``conversations``, with the digest of its repaired turns.

    Those without turns have zeros, an empty audit and the digest of nothing.
    """
    report, repaired = repair_conversations(turns)
    every = conversations.select("conv_id").where(F.col("conv_id").isNotNull()).distinct()
    digests = conversation_digests(repaired).withColumnRenamed("sha256", "repaired_sha256")
    full = every.join(report, "conv_id", "left").join(digests, "conv_id", "left")
    return full.fillna(0, ["gaps", *COUNTS]).fillna({"audit": "", "repaired_sha256": sha256().hexdigest()})
