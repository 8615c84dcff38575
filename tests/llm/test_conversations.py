import heapq
import random

from pyspark.sql import functions as F

from flightops.llm.conversations import pack_turns, repair_conversations, unsound_pairs

TURNS = "conv_id long, turn long, role string, text string, edit string"


def cheapest(turns):
    """Letters of the cheapest repair, by a search over whole edit sequences."""
    seen, found = set(), []
    for _, role, text in turns:
        found.append("gone" if not text.strip() or (role, text) in seen else "cut" if text.rstrip()[-1] not in ".!?" else "")
        seen.add((role, text))
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, letters, at, last = heapq.heappop(queue)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, letters
        wanted = "a" if last == "u" else "u"
        heapq.heappush(queue, (cost + 2, letters + "I", at, wanted))
        if at == len(turns):
            continue
        heapq.heappush(queue, (cost + 3, letters + "D", at + 1, last))
        if found[at] != "gone":
            cut, own = found[at] == "cut", turns[at][1][:1]
            heapq.heappush(queue, (cost + 2 + cut, letters + "R", at + 1, wanted))
            if own == wanted or own == "s" and not last:
                heapq.heappush(queue, (cost + cut, letters + "K", at + 1, own))


def test_repairs_are_the_cheapest_in_chunks_of_any_size(spark):
    # The turns are made up for the test.
    dice = random.Random(3)
    talks = {conv: sorted(((dice.choice([None, *range(30)]), dice.choice(["user", "assistant", "system", "", "tool"]),
                            dice.choice(["Yes.", "No!", "cut", " \n", f"{dice.random()}?"])) for _ in range(size)),
                          key=lambda t: (t[0] is not None, t)) for conv, size in enumerate([1, 2, 9, 40, 60, 25, 3])}
    talks[7] = [(i, "tool", f"{i}.") for i in range(12)]
    talks[8] = [(1, "user", "Again.")] * 20
    rows = [(conv, *turn, "x") for conv, turns in talks.items() for turn in turns]
    dice.shuffle(rows)
    for size in (3, 4096):
        chunks = pack_turns(spark.createDataFrame(rows, TURNS), size)
        letters: dict[int, str] = {}
        for r in repair_conversations(chunks).orderBy("conv_id", "chunk", "at").collect():
            letters[r["conv_id"]] = letters.get(r["conv_id"], "") + r["edit"] * r["times"]
        assert letters == {conv: cheapest(turns)[1] for conv, turns in talks.items()}
        pairs = {conv: sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
                 for conv, turns in talks.items()}
        assert dict(map(tuple, unsound_pairs(chunks).collect())) == pairs


def test_repaired_conversations_are_sound(spark):
    turns = [(1, 0, "system", "Rules."), (1, 1, "assistant", "Hello."), (1, 2, None, None), (None, 1, "user", "Alone?")]
    done = repair_conversations(pack_turns(spark.createDataFrame([(*t, None) for t in turns], TURNS)))
    kept = done.where("edit <> 'D'").groupBy("conv_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "at", "role", "text"))),
                                 lambda r: F.concat_ws(":", r["role"], r["text"])), "|").alias("talk"))
    assert dict(map(tuple, kept.collect())) == {
        1: "system:Rules.|user:|assistant:Hello.", None: "user:Alone?|assistant:"}
    assert repair_conversations(pack_turns(spark.createDataFrame([], TURNS))).count() == 0
