"""Repair of damaged conversations by the cheapest edits.

A conversation is sound if an optional system turn opens it and user and
assistant turns then alternate, the assistant's last.  Blank and repeated turns
are deleted; the rest is a shortest path over four states.  Long conversations
are cut into chunks that are searched at the same time: each starts from a
guessed vector of costs, and chunks run again for as long as the vector that
arrives from the next one differs from the guess by more than a constant.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightops.llm.stage import stored

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
CHUNK_TURNS, CHUNK_BYTES = 4096, 8 << 20

#: States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = "sua"
#: Cost of ending in each state: the turns still missing are inserted.
END = (0, 4, 2, 0)

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
SOUND_PAIRS = ("su", "ua", "au")
#: Place of the turns inserted at the end of a conversation.
LAST = 1 << 62

ITEM = "kind string, fault string, times long, turn long, role string, text string"
CHUNKS = f"conv_id long, chunk long, kinds string, opens string, closes string, unsound long, items array<struct<{ITEM}>>"
EDITS = "conv_id long, chunk long, at int, edit string, fault string, times long, turn long, role string, text string"


def _after(state: int, kind: str) -> int | None:
    """State after keeping a turn with this initial, if that is allowed."""
    if kind == "s":
        return SYSTEM if state == START else None
    wanted = NEXT[state]
    return wanted if kind in "ua" and INITIALS[wanted - 1] == kind else None


def _options(state: int, kind: str) -> Iterator[tuple[str, int, int]]:
    """Edit, cost and next state of each way to deal with a turn.

    Kinds are role initials, in upper case for truncated turns, or - for a turn that has to go.
    """
    yield DELETE, COST[DELETE], state
    if kind == "-":
        return
    cut = int(kind.isupper())
    kept = _after(state, kind.lower())
    if kept is not None:
        yield KEEP, COST[KEEP] + cut, kept
    yield REROLE, COST[REROLE] + cut, NEXT[state]


@lru_cache(maxsize=None)
def costs_before(kind: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Cheapest cost from each state before a turn, given those after it."""
    costs = [min(cost + after[to] for _, cost, to in _options(state, kind)) for state in range(4)]
    for _ in range(3):
        costs = [min(cost, COST[INSERT] + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def level(costs: tuple[int, ...]) -> tuple[int, ...]:
    """The vector less its least cost.  Few such vectors exist, so steps between them are remembered."""
    least = min(costs)
    return tuple(c - least for c in costs)


@lru_cache(maxsize=None)
def first_edits(state: int, kind: str, after: tuple[int, ...]) -> tuple[str, int]:
    """The first of the cheapest edits, by their letters, up to the end of a turn, and the state then."""
    costs, edits = costs_before(kind, after), ""
    while True:
        ways = [(edit, to) for edit, cost, to in _options(state, kind) if cost + after[to] == costs[state]]
        if COST[INSERT] + costs[NEXT[state]] == costs[state]:
            ways.append((INSERT, NEXT[state]))
        edit, state = min(ways)
        edits += edit
        if edit != INSERT:
            return edits, state


def backward(kinds: str, arriving: tuple[int, ...]) -> list[tuple[int, ...]]:
    """Level cost vectors before each turn of a chunk and, last, the one behind it."""
    vectors = [level(arriving)]
    for kind in reversed(kinds):
        vectors.append(level(costs_before(kind, vectors[-1])))
    return vectors[::-1]


def trace(kinds: str, arriving: tuple[int, ...], state: int) -> tuple[list[str], int]:
    """Edits for each turn of a chunk entered in `state`, and the state behind it."""
    edits = []
    for kind, after in zip(kinds, backward(kinds, arriving)[1:]):
        edit, state = first_edits(state, kind, after)
        edits.append(edit)
    return edits, state


def pack_turns(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """Turns (conv_id, turn, role, text) in order, packed into stored chunks of bounded size.

    The order is that of turn (nulls first), role and text, which also splits a
    conversation with very many turns over tasks.  Equal turns are counted
    first and travel as one.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.groupBy(*rows.columns).agg(F.count("*").alias("times")).withColumn("same", F.md5(F.concat_ws("\0", "role", "text")))
    place = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    first = rows.groupBy("conv_id", "same").agg(F.min(place).alias("first"), F.count("*").alias("n")).where(
        "n > 1").select(F.col("conv_id").alias("conv"), F.col("same").alias("other"), "first")
    found = rows.join(first, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("same") == F.col("other")), "left")
    trimmed = F.rtrim("text", F.lit(SPACE))
    fault = (F.when(trimmed == "", BLANK).when(place != F.col("first"), DUPLICATE)
             .when(~F.substring(trimmed, -1, 1).isin(".", "!", "?"), TRUNCATED))
    order = ["conv_id", "turn", "role", "text"]
    dealt = found.select(*order, "times", fault.alias("fault")).repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(dealt.withColumn("part", F.spark_partition_id()).mapInArrow(
        lambda batches: _packed(batches, chunk_turns), CHUNKS), "chunks")


def _packed(batches: Iterator[pa.RecordBatch], chunk_turns: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("conv_id", pa.int64()), ("chunk", pa.int64()), ("kinds", pa.string()), ("opens", pa.string()),
        ("closes", pa.string()), ("unsound", pa.int64()),
        ("items", pa.list_(pa.struct([(c.split()[0], pa.int64() if c.endswith("long") else pa.string())
                                      for c in ITEM.split(", ")])))])
    number, done, waiting = 0, [], 0
    conv, items, size, unsound, opens, closes = None, [], 0, 0, "", ""

    def close(part: int) -> None:
        nonlocal number, items, size, unsound
        if items:
            done.append({"conv_id": conv, "chunk": (part << 32) + number, "kinds": "".join(i["kind"] for i in items),
                         "opens": opens, "closes": closes, "unsound": unsound, "items": items})
            number, items, size, unsound = number + 1, [], 0, 0

    part = 0
    for batch in batches:
        for row in batch.to_pylist():
            part = row["part"]
            if items and (row["conv_id"] != conv or len(items) >= chunk_turns or size > CHUNK_BYTES):
                close(part)
            conv, initial, fault, times = row["conv_id"], row["role"][:1], row["fault"], row["times"]
            if items:
                unsound += closes + initial not in SOUND_PAIRS
            else:
                opens = initial
            unsound += times - 1
            closes = initial
            item = {"turn": row["turn"], "role": row["role"]}
            if fault in (BLANK, DUPLICATE):
                items.append(item | {"kind": "-", "fault": fault, "times": times})
            else:
                kind = initial if initial and initial in INITIALS else "o"
                items.append(item | {"kind": kind.upper() if fault else kind, "fault": fault, "times": 1, "text": row["text"]})
                if times > 1:
                    items.append(item | {"kind": "-", "fault": DUPLICATE, "times": times - 1})
            size += len(row["text"])
            waiting += len(row["text"]) + 64
        if waiting > CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(done, schema=schema)
            done, waiting = [], 0
    close(part)
    yield pa.RecordBatch.from_pylist(done, schema=schema)


def _searched(chain: DataFrame) -> DataFrame:
    """Costs that leave each chunk at its front, and the state behind it for each state before it."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                arriving = tuple(row["arriving"])
                row["leaving"] = backward(row["kinds"], arriving)[0]
                row["exits"] = [trace(row["kinds"], arriving, state)[1] for state in range(4)]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("chunk", pa.int64()), ("following", pa.int64()), ("previous", pa.int64()), ("kinds", pa.string()),
                *((c, pa.list_(pa.int64())) for c in ("arriving", "leaving", "exits"))]))

    return stored(chain.select("chunk", "following", "previous", "kinds", "arriving").mapInArrow(
        search, "chunk long, following long, previous long, kinds string, arriving array<long>, leaving array<long>,"
                " exits array<long>"), "costs")


def _boundaries(chunks: DataFrame) -> DataFrame:
    """For chunks of conversations with several: the costs behind each, the state before it, and whether it is the last."""
    live = chunks.where(F.translate("kinds", "-", "") != "")
    # Only chunk numbers meet here, one for thousands of turns.
    order = Window.partitionBy("conv_id").orderBy("chunk")
    links = live.select("conv_id", "chunk").select(
        "chunk", F.lead("chunk").over(order).alias("following"), F.lag("chunk").over(order).alias("previous"))
    links = links.where("following is not null or previous is not null")
    guess = F.when(F.col("following").isNull(), F.array(*map(F.lit, level(END)))).otherwise(F.array(*[F.lit(0)] * 4))
    chain = _searched(links.join(live.select("chunk", "kinds"), "chunk").withColumn("arriving", guess))
    while True:
        came = chain.select(F.col("chunk").alias("following"), F.col("leaving").alias("came"))
        checked = chain.join(came, "following", "left").withColumn("came", F.coalesce("came", "arriving"))
        if checked.where("came <> arriving").isEmpty():
            break
        chain = _searched(checked.withColumn("arriving", F.col("came")))
    states = stored(chain.select("chunk", "previous", "following", "arriving", "exits", F.lit(START).cast("long").alias("state")), "states")
    while True:
        came = states.select(F.col("chunk").alias("previous"), F.get("exits", F.col("state").cast("int")).alias("came"))
        checked = states.join(came, "previous", "left").withColumn("came", F.coalesce("came", F.lit(START)))
        if checked.where("came <> state").isEmpty():
            return states.select("chunk", "arriving", "state", F.col("following").isNull().alias("ends"))
        states = stored(checked.withColumn("state", F.col("came")).select(*states.columns), "states")


def repair_conversations(chunks: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation of `pack_turns` sound, one row per turn or edit.

    Turns may be kept (K, free), given the role user or assistant (R, 2),
    deleted (D, 3) or inserted without text (I, 2); truncated turns that stay
    cost 1.  Of equally cheap repairs the one whose letters sort first counts.
    Returns conv_id, chunk and at (the order), edit, fault (blank, duplicate,
    truncated or null), times (for equal turns deleted together), turn, role and
    text.  All rows but the deleted ones form the repaired conversation.  Null
    role and text are empty; turns without conv_id form one conversation.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind])
                            for name, kind in (c.split() for c in EDITS.split(", "))])
        for batch in batches:
            rows, size = [], 0
            for i in range(len(batch)):
                (chunk,) = batch.slice(i, 1).to_pylist()
                state = chunk["state"] or START
                edits, end = trace(chunk["kinds"], tuple(chunk["arriving"] or END), state)
                place = {"conv_id": chunk["conv_id"], "chunk": chunk["chunk"]}

                def insert(**more) -> None:
                    nonlocal state
                    state = NEXT[state]
                    rows.append(place | {"at": len(rows), "edit": INSERT, "times": 1, "role": ROLES[state], "text": ""} | more)

                for item, letters in zip(chunk["items"], edits):
                    for _ in letters[:-1]:
                        insert()
                    edit = letters[-1]
                    if edit == KEEP:
                        state = _after(state, item["kind"].lower())
                    elif edit == REROLE:
                        state = NEXT[state]
                        item["role"] = ROLES[state]
                    rows.append(place | item | {"at": len(rows), "edit": edit})
                if chunk["ends"] is not False:
                    while state in (SYSTEM, USER):
                        insert(chunk=LAST)
                size += sum(len(item["text"] or "") + 64 for item in chunk["items"])
                if size > CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    known = _boundaries(chunks)
    return chunks.select("conv_id", "chunk", "kinds", "items").join(known, "chunk", "left").mapInArrow(write, EDITS)


def unsound_pairs(chunks: DataFrame) -> DataFrame:
    """For each conversation of `pack_turns`, how many neighbouring turns have roles in no sound order."""
    behind = F.lag("closes").over(Window.partitionBy("conv_id").orderBy("chunk"))
    joint = F.concat(behind, "opens")
    return chunks.select("conv_id", "unsound", F.coalesce(~joint.isin(*SOUND_PAIRS), F.lit(False)).cast("long").alias(
        "joint")).groupBy("conv_id").agg(F.sum(F.col("unsound") + F.col("joint")).alias("illegal"))
