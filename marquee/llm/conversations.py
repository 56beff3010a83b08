"""Repair the turn structure of chat conversations at the least cost.

A conversation is well formed if it is empty, or if an optional system turn is
followed by pairs of a user and an assistant turn. Rows can be kept, deleted or
given the role user or assistant, and empty turns can be put in. Of the cheapest
repairs, the one whose edits spell the least text is taken (D, I, K, R for
delete, insert, keep, rerole), so that every run gives the same.

The search is the usual one over four states: nothing yet, after system, after
user, after assistant. What matters of the rest of a conversation is only the
cost of finishing from each state, and less their minimum these four costs form
few different vectors. For each vector and each block of ``BLOCK`` rows a table
holds the vector before the block, so a conversation is worked through from its
end by lookup. The edits are then read off from its start, block by block: the
vectors inside a block are found again from the one after it, which shows every
edit that is still among the cheapest.

One conversation may hold a large share of all rows. Its rows are spread over
tasks by range of turn; only one byte a row, as much as the list of its edits,
comes together in the end. ``repaired_turns`` passes the texts of a conversation
through one task as a stream.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.hot_keys import stored

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
"""Costs; a truncated turn that stays costs extra. Keeping a turn is free."""
BLOCK = 4
"""Rows that one table lookup covers."""
BLANKS = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")

# States: 0 nothing yet, 1 after system, 2 after user, 3 after assistant.
_FILLED = (2, 2, 3, 2)  # the state after a turn whose role we may choose
_KEPT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_AT_END = (0, 2 * INSERT, INSERT, 0)
_ROLES = "sua-"  # the last stands for every other role
# A row as one byte: its role's place in _ROLES plus 4 times its fault.
SOUND, BLANK, DUPLICATE, CUT_OFF = range(4)
_MUST_GO = 8  # symbols: role's place plus 4 if truncated, or this
_SYMBOLS = 9
_SYMBOL = np.array([_MUST_GO if fault in (BLANK, DUPLICATE) else role + 4 * (fault == CUT_OFF)
                    for fault in range(4) for role in range(4)])
_LEGAL_PAIRS = np.array([a + b in ("su", "ua", "au") for a in _ROLES for b in _ROLES])


def _edits(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a row: the edit, its cost and the state after it."""
    edits = [("D", DELETE, state)]
    if symbol != _MUST_GO:
        role, extra = _ROLES[symbol % 4], TRUNCATED * (symbol >= 4)
        if role in _KEPT[state]:
            edits.append(("K", extra, _KEPT[state][role]))
        edits.append(("R", REROLE + extra, _FILLED[state]))
    return edits


def _costs_before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The cost of finishing from each state before a row, given those after it."""
    costs = [min(cost + after[to] for _, cost, to in _edits(symbol, state)) for state in range(4)]
    for state in (2, 3, 2, 0, 1):  # a turn may be put in first
        costs[state] = min(costs[state], INSERT + costs[_FILLED[state]])
    return tuple(costs)


class RepairTables:
    """Vectors of costs less their minimum, and how blocks of rows lead from one to another."""

    def __init__(self) -> None:
        self.vectors = [_AT_END]
        known, rows = {_AT_END: 0}, []
        for after in self.vectors:  # grows while it is read
            row = []
            for symbol in range(_SYMBOLS):
                costs = _costs_before(symbol, after)
                least = min(costs)
                vector = tuple(c - least for c in costs)
                if vector not in known:
                    known[vector] = len(self.vectors)
                    self.vectors.append(vector)
                row.append((known[vector], least))
            rows.append(row)
        one = np.array(rows)
        self.one_vector, self.one_cost = one[:, :, 0], one[:, :, 1]
        # By vector after the block and the block's symbols, the first most significant.
        vector, cost = np.arange(len(rows))[:, None], np.zeros((len(rows), 1), dtype=np.int64)
        for _ in range(BLOCK):
            cost = (cost[:, None, :] + self.one_cost[vector].transpose(0, 2, 1)).reshape(len(rows), -1)
            vector = self.one_vector[vector].transpose(0, 2, 1).reshape(len(rows), -1)
        self.block_vector, self.block_cost = vector.tolist(), cost.tolist()
        self.expand = functools.lru_cache(maxsize=1 << 16)(self._expand)

    def _expand(self, symbols: tuple[int, ...], after: int, state: int) -> tuple[str, int]:
        """The least cheapest edits of a block entered in ``state``, and the state they lead to."""
        costs = [self.vectors[after]]
        for symbol in reversed(symbols):
            costs.append(_costs_before(symbol, costs[-1]))
        costs.reverse()
        done = ""
        for symbol, here, then in zip(symbols, costs, costs[1:]):
            while True:
                choices = [(e, to) for e, cost, to in _edits(symbol, state) if cost + then[to] == here[state]]
                if here[state] == INSERT + here[_FILLED[state]]:
                    choices.append(("I", _FILLED[state]))
                edit, state = min(choices)
                done += edit
                if edit != "I":
                    break
        return done, state

    def repair(self, symbols: np.ndarray) -> tuple[int, str]:
        """The least cost of a repair and its edits."""
        rest = len(symbols) % BLOCK
        tail = tuple(symbols[len(symbols) - rest:].tolist())
        vector, cost = 0, 0
        for symbol in reversed(tail):
            cost += int(self.one_cost[vector, symbol])
            vector = int(self.one_vector[vector, symbol])
        blocks = symbols[:len(symbols) - rest].reshape(-1, BLOCK)
        after = []
        for block in reversed((blocks @ _SYMBOLS ** np.arange(BLOCK)[::-1]).tolist()):
            after.append(vector)
            cost += self.block_cost[vector][block]
            vector = self.block_vector[vector][block]
        cost += self.vectors[vector][0]
        state, edits = 0, []
        for block, vector in itertools.chain(zip(map(tuple, blocks.tolist()), reversed(after)), [(tail, 0)]):
            done, state = self.expand(block, vector, state)
            edits.append(done)
        while _AT_END[state]:
            edits.append("I")
            state = _FILLED[state]
        return cost, "".join(edits)


@functools.lru_cache(maxsize=1)
def repair_tables() -> RepairTables:
    """One set of tables per Python worker."""
    return RepairTables()


def _spoken(turns: DataFrame) -> DataFrame:
    """Turns with ``said``, a digest of role and text. A null role or text counts as one space."""
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    return turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
        F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text))).alias("said"))


def _row_codes(spoken: DataFrame) -> DataFrame:
    """One row per different row: ``conv_id``, ``turn``, ``role``, ``said``, its ``copies`` and ``code``."""
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = F.when(last == "", BLANK).when(last.isin(*SENTENCE_ENDS), SOUND).otherwise(CUT_OFF)
    rows = stored(spoken.withColumn("fault", fault).groupBy("conv_id", "turn", "role", "said").agg(
        F.count("*").alias("copies"), F.first("fault").alias("fault")), "turn-codes")

    def place(turn: Column) -> Column:  # nulls come first
        return F.struct(turn.isNotNull(), turn)

    first = rows.groupBy("conv_id", "said").agg(F.count("*").alias("turns"), F.min(place(F.col("turn"))).alias("first")).where("turns > 1")
    again = (F.col("fault") != BLANK) & F.coalesce(place(F.col("turn")) > F.col("first"), F.lit(False))
    role = F.position(F.left("role", F.lit(1)), F.lit(_ROLES[:3]))
    code = F.when((F.col("role") == "") | (role == 0), len(_ROLES) - 1).otherwise(role - 1) + 4 * F.when(again, DUPLICATE).otherwise(F.col("fault"))
    return rows.join(first, ["conv_id", "said"], "left").select("conv_id", "turn", "role", "said", "copies", code.alias("code"))


def _pieces(rows: DataFrame) -> DataFrame:
    """Stretches of conversations, one byte a row, cut where a batch of rows ends."""
    schema = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, piece bigint, codes binary, first bigint, last bigint, turns bigint"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = TaskContext.get().partitionId() << 32
        for batch in batches:
            if not len(batch):
                continue
            ids, turns = batch.column(0), batch.column(1)
            starts = np.flatnonzero(np.concatenate(([True], ids[1:].to_numpy(zero_copy_only=False) != ids[:-1].to_numpy(zero_copy_only=False))))
            known = turns.is_valid().to_numpy(zero_copy_only=False)
            turn = turns.fill_null(0).to_numpy()
            new = known & np.concatenate(([True], (turn[1:] != turn[:-1]) | ~known[:-1]))
            new[starts] = known[starts]
            copies, code = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            out = []
            for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(batch)]):
                # Of equal rows in one turn, all but the first are duplicates; a blank stays blank.
                codes = np.repeat(code[a:b], copies[a:b])
                ends = np.cumsum(copies[a:b])
                more = np.ones(len(codes), dtype=bool)
                more[ends - copies[a:b]] = False
                codes[more & (codes // 4 != BLANK)] = codes[more & (codes // 4 != BLANK)] % 4 + 4 * DUPLICATE
                held = np.flatnonzero(known[a:b])
                span = (int(turn[a + held[0]]), int(turn[b - 1])) if len(held) else (None, None)
                out.append((ids[a].as_py(), piece, codes.astype(np.uint8).tobytes(), *span, int(new[a:b].sum())))
                piece += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (ids.type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()))],
                ["conv_id", "piece", "codes", "first", "last", "turns"])

    order = ["conv_id", "turn", "role", "said"]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "turn", "copies", "code").mapInArrow(cut, schema)


def find_repairs(turns: DataFrame) -> DataFrame:
    """Per conversation what is wrong with it and the cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Rows are taken by turn, nulls first; those of one turn by role, then
    by a digest of their content. A null role or text counts as one space; rows
    without a ``conv_id`` are left out. Returned are

    * ``gaps``: turn numbers missing between the first and the last
    * ``blank``, ``duplicate``, ``truncated``: rows by their first fault: without
      text, with the role and text of an earlier row, or not ending a sentence
    * ``illegal``: neighbours whose roles can't follow each other
    * ``cost`` and ``audit``: of the repair, and its edits in order
    """
    rows = stored(_row_codes(_spoken(turns)), "turn-rows")
    parts = _pieces(rows).groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("piece", "codes", "first", "last", "turns"))).alias("pieces"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = repair_tables()
        for batch in batches:
            out = []
            for pieces in batch.column(1).to_pylist():
                codes = np.frombuffer(b"".join([p["codes"] for p in pieces]), np.uint8).astype(np.int64)
                spans = [p for p in pieces if p["turns"]]
                distinct = sum(p["turns"] for p in spans) - sum(a["last"] == b["first"] for a, b in zip(spans, spans[1:]))
                gaps = spans[-1]["last"] - spans[0]["first"] + 1 - distinct if spans else 0
                faults = np.bincount(codes // 4, minlength=4)
                role = codes % 4
                illegal = int((~_LEGAL_PAIRS[role[:-1] * 4 + role[1:]]).sum())
                out.append((gaps, *faults[1:].tolist(), illegal, *tables.repair(_SYMBOL[codes])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array([r[i] for r in out], pa.int64()) for i in range(6)], pa.array([r[6] for r in out], pa.string())],
                ["conv_id", *counts, "audit"])

    id_type = turns.schema["conv_id"].dataType.simpleString()
    return parts.mapInArrow(solve, f"conv_id {id_type}, {', '.join(f'{c} bigint' for c in counts)}, audit string")


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns after the edits of ``find_repairs``: ``conv_id``, ``place`` from 0, ``role``, ``text``.

    Each conversation lies in one partition, in order. It passes through as a
    stream, so a task holds a batch of rows and one list of edits at a time.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    edits = repairs.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"),
                           F.col("audit").alias("text"), F.lit(None).cast("binary").alias("said"), F.lit(0).alias("kind"))
    rows = edits.unionByName(_spoken(turns).withColumn("kind", F.lit(1)))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, left, place, due = None, iter(""), 0, "user"
        out: list[tuple] = []

        def add(role: str, text: str) -> None:
            nonlocal place, due
            out.append((conv, place, role, text))
            place, due = place + 1, "assistant" if role.startswith("u") else "user"

        def fill() -> str:
            """Put in the turns that come next; returns the edit of the row after them."""
            for edit in left:
                if edit != "I":
                    return edit
                add(due, "")
            return ""

        def flush() -> pa.RecordBatch:
            columns = list(zip(*out)) or [[]] * 4
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (ids.type, pa.int64(), pa.string(), pa.string()))],
                                              ["conv_id", "place", "role", "text"])

        ids = None
        for batch in batches:
            ids = batch.column(0)
            for row_conv, kind, role, text in zip(*[c.to_pylist() for c in batch.columns]):
                if kind == 0:
                    fill()
                    conv, left, place, due = row_conv, iter(text), 0, "user"
                    continue
                edit = fill()
                if edit != "D":
                    add(due if edit == "R" else role, text)
            yield flush()
        if ids is not None:
            fill()
            yield flush()

    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "said")
            .select("conv_id", "kind", "role", "text").mapInArrow(apply, f"conv_id {id_type}, place bigint, role string, text string"))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """Per conversation of ``repaired_turns`` the SHA-256 of its ``role:text`` lines,
    which need no more than the order in which they come."""
    id_type = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, sha, kind = None, None, None
        for batch in batches:
            kind, done = batch.column(0).type, []
            for row_conv, place, role, text in zip(*[c.to_pylist() for c in batch.columns]):
                if place == 0:
                    if sha is not None:
                        done.append((conv, sha.hexdigest()))
                    conv, sha = row_conv, hashlib.sha256(f"{role}:{text}".encode())
                else:
                    sha.update(f"\n{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string())],
                                             ["conv_id", "repaired_sha256"])
        if sha is not None:
            yield pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([sha.hexdigest()])], ["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(digest, f"conv_id {id_type}, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``find_repairs`` with ``repaired_sha256``, a digest of each repaired conversation,
    for every ``conv_id`` in ``conversations``; one without any turns needs no repair."""
    repairs = stored(find_repairs(turns), "repairs")
    digests = conversation_digests(repaired_turns(turns, repairs))
    nothing = hashlib.sha256(b"").hexdigest()
    joined = conversations.where("conv_id is not null").select("conv_id").distinct().join(repairs, "conv_id", "left").join(digests, "conv_id", "left")
    return joined.na.fill(0, ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]).na.fill({"audit": "", "repaired_sha256": nothing})
