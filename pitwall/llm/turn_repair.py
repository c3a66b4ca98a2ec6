"""Repair the order of turns in conversations with as few edits as possible.

A whole conversation is empty, or a possible system turn followed by pairs of a user and an
assistant turn. Blank and repeated messages must go; others may stay, take another role or go,
and empty turns may be put in. Each edit has a price, and the cheapest repair is found by dynamic
programming over four states, named after the last turn: none, system, user, assistant.

Messages with the same role and fault act alike. A run of them is one step: its prices between
states are a power of the prices of one message under (min, +), put together from cached binary
powers. From the prices of what remains, the edits are then read off in order.

Conversations lie in sorted range partitions. A long one may reach over several of them; its
parts are joined by their price matrices, of which a partition has two at most that matter.
"""

from __future__ import annotations

import hashlib
import itertools
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import materialize

NONE, SYSTEM, USER, ASSISTANT = range(4)
#: What a user or assistant turn after each state leads to.
FOLLOWING = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Prices of the edits, and of a truncated message that stays.
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
#: Price of ending a conversation in each state.
ENDING = (0, 2 * INSERT, INSERT, 0)
#: Symbol of messages that must go; others have the first letter of their role and ``.`` if truncated.
DOOMED = "-"
FIRST_TURN = -(2**63)

Prices = tuple[int, ...]
Matrix = tuple[Prices, ...]


def _edits(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """What may be done with a message: edit, price and next state, in alphabetical order."""
    found = [("D", DELETE, state)]
    if symbol != DOOMED:
        price, following = TRUNCATED * symbol.endswith("."), FOLLOWING[state]
        if symbol[0] == "s" and state == NONE:
            found.append(("K", price, SYSTEM))
        elif symbol[0] in "ua" and ROLES[following][0] == symbol[0]:
            found.append(("K", price, following))
        found.append(("R", price + REROLE, following))
    return found


def _product(left: Matrix, right: Matrix) -> Matrix:
    return tuple(tuple(min(a + row[j] for a, row in zip(line, right)) for j in range(4)) for line in left)


@lru_cache(maxsize=None)
def _power(symbol: str, exponent: int) -> Matrix:
    """Prices between states over 2**exponent messages of one symbol, with turns put in before each."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return _product(half, half)
    never = 1 << 60
    lines = []
    for state in range(4):
        line, spent = [never] * 4, 0
        for _ in range(3):
            for _, price, following in _edits(symbol, state):
                line[following] = min(line[following], spent + price)
            state, spent = FOLLOWING[state], spent + INSERT
        lines.append(tuple(line))
    return tuple(lines)


@lru_cache(maxsize=1 << 16)
def _before(symbol: str, count: int, after: Prices) -> Prices:
    """Prices before a run of messages from those after it, less what all states have in common."""
    for exponent in range(count.bit_length()):
        if count >> exponent & 1:
            after = tuple(min(a + b for a, b in zip(line, after)) for line in _power(symbol, exponent))
    return tuple(price - min(after) for price in after)


@lru_cache(maxsize=1 << 16)
def _choice(symbol: str, state: int, after: Prices) -> tuple[str, int]:
    """The first cheapest edits for one message, turns put in before it included, and the next state."""
    prices = tuple(min(a + b for a, b in zip(line, after)) for line in _power(symbol, 0))
    chosen = ""
    while True:
        for edit, price, following in sorted([*_edits(symbol, state), ("I", INSERT, -1)]):
            if edit == "I" and price + prices[FOLLOWING[state]] == prices[state]:
                chosen, state = chosen + "I", FOLLOWING[state]
                break
            if edit != "I" and price + after[following] == prices[state]:
                return chosen + edit, following


def cheapest_edits(symbols: list[tuple[str, int]], state: int = NONE, after: Prices = ENDING) -> tuple[list[str], int]:
    """Edits for messages given as (symbol, count), one text of edits for each, and the last state.

    Of equally cheap repairs the one whose edits come first in the alphabet is taken. ``after``
    has the prices of what follows. Where a run must go, its edits are given once.
    """
    runs = [(symbol, list(group)) for symbol, group in itertools.groupby(symbols, key=lambda entry: entry[0])]
    follows = [after]
    for symbol, group in reversed(runs):
        follows.append(_before(symbol, sum(count for _, count in group), follows[-1]))
    found: list[str] = []
    for (symbol, group), after in zip(runs, reversed(follows[:-1])):
        if symbol == DOOMED:
            found += ["D"] * len(group)
            continue
        inner = [after]
        for _ in group[1:]:
            inner.append(_before(symbol, 1, inner[-1]))
        for prices in reversed(inner):
            edits, state = _choice(symbol, state, prices)
            found.append(edits)
    return found, state


def _ordered(messages: DataFrame) -> DataFrame:
    """Messages in the order of their turns, copies counted, in partitions that a long conversation may cross."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = messages.select("conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(FIRST_TURN)).alias("turn"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    rows = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    said = F.sha2(F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("-")), F.length("role"), "role", "text"), 256)
    rows = rows.withColumn("said", said)
    first = rows.groupBy("said").agg(F.min("turn").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    fault = (
        F.when(blank, "blank")
        .when(F.col("turn") > F.col("first"), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    keys = ["conv_id", "turn", "role", "text"]
    marked = rows.join(first, "said", "left").select(*keys, "copies", fault.alias("fault"))
    return materialize(marked.repartitionByRange(*keys).sortWithinPartitions(*keys))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list[dict]]]:
    """The messages of one conversation after the other."""
    rows = (row for batch in batches for row in batch.to_pylist())
    return ((conversation, list(group)) for conversation, group in itertools.groupby(rows, key=lambda row: row["conv_id"]))


def _symbols(messages: list[dict]) -> list[tuple[str, int]]:
    """Symbol and count of each message; copies after a first one that may stay are a step of their own."""
    found = []
    for message in messages:
        if message["fault"] in ("blank", "duplicate"):
            found.append((DOOMED, message["copies"]))
            continue
        initial = message["role"][:1]
        found.append(((initial if initial and initial in "sua" else "?") + "." * (message["fault"] == "truncated"), 1))
        if message["copies"] > 1:
            found.append((DOOMED, message["copies"] - 1))
    return found


def _crossing(ordered: DataFrame) -> dict[tuple[int, object], tuple[int, Prices, str, bool]]:
    """For parts of conversations that cross partitions: first state, prices after it, last role before it, whether it ends."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, kept = TaskContext.get().partitionId(), []
        for conversation, messages in _parts(batches):
            del kept[1:]  # the first and the last conversation
            kept.append((conversation, messages))
        for conversation, messages in kept:
            total: Matrix = tuple(tuple(0 if i == j else 1 << 50 for j in range(4)) for i in range(4))
            for symbol, count in _symbols(messages):
                for exponent in range(count.bit_length()):
                    if count >> exponent & 1:
                        total = _product(total, _power(symbol, exponent))
            yield pa.RecordBatch.from_pylist([{"part": part, "conv_id": conversation, "prices": [x for line in total for x in line], "last": messages[-1]["role"][:1] or "?"}], schema=pa.schema({"part": pa.int32(), "conv_id": pa.int64(), "prices": pa.list_(pa.int64()), "last": pa.string()}))

    by_conversation = defaultdict(list)
    for row in ordered.mapInArrow(measure, "part int, conv_id long, prices array<long>, last string").collect():
        by_conversation[row.conv_id].append(row)
    crossing = {conversation: sorted(rows, key=lambda row: row.part) for conversation, rows in by_conversation.items() if len(rows) > 1}
    after: dict[tuple[int, object], Prices] = {}
    for conversation, rows in crossing.items():
        prices: Prices = ENDING
        for row in reversed(rows):
            after[row.part, conversation] = prices
            prices = tuple(min(a + b for a, b in zip(row.prices[4 * i : 4 * i + 4], prices)) for i in range(4))
            prices = tuple(price - min(prices) for price in prices)
    if not crossing:
        return {}

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for conversation, messages in _parts(batches):
            if (part, conversation) in after:
                ends = [cheapest_edits(_symbols(messages), state, after[part, conversation])[1] for state in range(4)]
                yield pa.RecordBatch.from_pylist([{"part": part, "conv_id": conversation, "ends": ends}], schema=pa.schema({"part": pa.int32(), "conv_id": pa.int64(), "ends": pa.list_(pa.int32())}))

    ends = {(row.part, row.conv_id): row.ends for row in ordered.mapInArrow(follow, "part int, conv_id long, ends array<int>").collect()}
    found = {}
    for conversation, rows in crossing.items():
        state, last = NONE, ""
        for row in rows:
            found[row.part, conversation] = (state, after[row.part, conversation], last, row is rows[-1])
            state, last = ends[row.part, conversation][state], row.last
    return found


EDITS = "conv_id long, place long, edit string, times long, turn long, role string, text string, fault string, cost long, illegal long"


def repair_turns(messages: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation, as a list of edits.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns one row for each edit, in
    the order of ``place`` within its conversation: ``edit`` (``K`` keep, ``R`` change the role,
    ``D`` delete, ``I`` insert), how many ``times`` it applies (copies are deleted together), the
    ``turn`` it applies to (null for inserts), ``role`` and ``text`` as repaired (null if deleted),
    the message's ``fault`` (``blank``, ``duplicate`` or ``truncated``, the first that holds), the
    ``cost``, and how many neighbours on its left are out of order before the repair.

    Messages that share a turn stand by role and text, null turns come first, null roles and texts
    count as empty. A null ``conv_id`` is a conversation like any other. Other columns are not read.
    """
    ordered = _ordered(messages.withColumn("conv_id", F.col("conv_id").cast("long")))
    crossing = _crossing(ordered)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place = TaskContext.get().partitionId(), itertools.count()
        for conversation, rows in _parts(batches):
            state, after, last, ends = crossing.get((part, conversation), (NONE, ENDING, "", True))
            edits = iter(cheapest_edits(_symbols(rows), state, after)[0])
            found: list[dict] = []

            def add(edit: str, role: str | None, text: str | None, times: int = 1, turn: int | None = None, fault: str | None = None, cost: int = 0, illegal: int = 0) -> None:
                found.append({"conv_id": conversation, "place": (part << 40) + next(place), "edit": edit, "times": times, "turn": turn, "role": role, "text": text, "fault": fault, "cost": cost, "illegal": illegal})

            for row in rows:
                turn, initial, copies = None if row["turn"] == FIRST_TURN else row["turn"], row["role"][:1] or "?", row["copies"]
                illegal = int(bool(last) and last + initial not in ("su", "ua", "au"))
                last, chosen = initial, next(edits)
                for edit in chosen:
                    if edit == "I":
                        state = FOLLOWING[state]
                        add("I", ROLES[state], "", cost=INSERT)
                        continue
                    if edit == "D":
                        doomed = row["fault"] in ("blank", "duplicate")
                        times = copies if doomed else 1
                        add("D", None, None, times, turn, row["fault"], DELETE * times, illegal + times - 1)
                    else:
                        state = SYSTEM if edit == "K" and initial == "s" else FOLLOWING[state]
                        add(edit, row["role"] if edit == "K" else ROLES[state], row["text"], 1, turn, row["fault"], REROLE * (edit == "R") + TRUNCATED * (row["fault"] == "truncated"), illegal)
                if copies > 1 and row["fault"] not in ("blank", "duplicate"):
                    next(edits)
                    add("D", None, None, copies - 1, turn, "duplicate", DELETE * (copies - 1), copies - 1)
            while ends and ENDING[state]:
                state = FOLLOWING[state]
                add("I", ROLES[state], "", cost=INSERT)
            columns = {name: pa.int64() if kind == "long" else pa.string() for name, kind in (column.split() for column in EDITS.split(", "))}
            yield pa.RecordBatch.from_pylist(found, schema=pa.schema(columns))

    return ordered.mapInArrow(repair, EDITS)


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row for each conversation: counts of faults, the price, all edits and a digest.

    Edits are streamed in order, so memory holds one hash state and one letter for each edit,
    however long a conversation is. ``gaps`` counts the numbers missing between the first and the
    last turn. The digest is that of ``role:text`` of every turn, joined by line breaks.
    """
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        schema = pa.schema({"conv_id": pa.int64(), **dict.fromkeys(numbers, pa.int64()), "audit": pa.string(), "repaired": pa.string()})
        done: list[dict] = []
        for conversation, group in itertools.groupby(rows, key=lambda row: row["conv_id"]):
            totals, audit, state, first, last, distinct, turns = dict.fromkeys(numbers, 0), [], hashlib.sha256(), None, None, 0, 0
            for row in group:
                if row["fault"]:
                    totals[row["fault"]] += row["times"]
                totals["illegal"] += row["illegal"]
                totals["cost"] += row["cost"]
                audit.append(row["edit"] * row["times"])
                if row["turn"] is not None and row["turn"] != last:
                    first, last, distinct = row["turn"] if first is None else first, row["turn"], distinct + 1
                if row["role"] is not None:
                    state.update(f"{'\n' if turns else ''}{row['role']}:{row['text']}".encode())
                    turns += 1
            totals["gaps"] = 0 if first is None else last - first + 1 - distinct
            done.append({"conv_id": conversation, **totals, "audit": "".join(audit), "repaired": state.hexdigest()})
            if len(done) == 4_096:
                yield pa.RecordBatch.from_pylist(done, schema=schema)
                done = []
        yield pa.RecordBatch.from_pylist(done, schema=schema)

    placed = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return placed.mapInArrow(summarise, f"conv_id long, {', '.join(f'{name} long' for name in numbers)}, audit string, repaired string")
