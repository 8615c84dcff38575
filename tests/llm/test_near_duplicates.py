import random

from flightops.llm.components import connected_components
from flightops.llm.near_duplicates import near_duplicates, possible_pairs, rarest_shingles


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def _shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def _check_against_all_pairs(spark, texts: list[str | None]) -> None:
    sets = [_shingles(t) for t in texts]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    rows = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in range(len(texts))}


def _edited(rng: random.Random, words: list[str], edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"other{rng.randrange(3)}"
    return " ".join(words)


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    texts: list[str | None] = [None, "", "short text", "Short  text", "short one"]
    for _ in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(60)]
        texts += [_edited(rng, words, rng.choice([0, 1, 2, 3])) for _ in range(6)]
    _check_against_all_pairs(spark, texts)


def test_a_large_group_of_loose_copies(spark):
    """Copies of one text with 1 to 9 edits: some reach the similarity, many only come close."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(120)]
    texts = [_edited(rng, words[:rng.randrange(90, 121)], rng.randrange(1, 10)) for _ in range(250)]
    _check_against_all_pairs(spark, texts)


def test_pairs_that_share_no_rare_shingle_are_left_out(spark):
    """Each text has 10 words of its own before 30 common ones, so no two reach 75%."""
    common = " ".join(f"c{i}" for i in range(30))
    texts = [(0, i, " ".join(f"own{i}x{j}" for j in range(10)) + " " + common) for i in range(1, 21)]
    rare = rarest_shingles(spark.createDataFrame(texts, "block int, id long, text string"), 1, 5, 75)
    assert rare.groupBy("id").count().count() == 20
    assert possible_pairs(rare.withColumn("component", rare["id"]), 75).count() == 0


def test_an_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rows_without_an_id_stay(spark):
    rows = near_duplicates(spark.createDataFrame([(None, "a b"), (2, "a b")], "doc_id long, text string")).collect()
    assert all(r["kept"] for r in rows)
