import pytest
from pyspark.sql import functions as F

from flightops.llm.decontamination import find_passages
from flightops.llm.licenses import find_licences
from flightops.llm.mixing import mix_sources

PASSAGE = "The quick brown fox jumps over the lazy dog while seven wizards quietly brew a potent green elixir at dawn."


@pytest.mark.parametrize("block_chars", [10, 1 << 20])
def test_passages_are_found_up_to_some_edits(spark, block_chars):
    docs = spark.createDataFrame([
        (1, f"before {PASSAGE} after"), (2, PASSAGE.replace("seven", "eleven").upper()), (3, PASSAGE[:50]),
        (4, None), (5, ""), (6, "Nothing of that kind stands here, only other words in some other order. " * 3)],
        "doc_id long, text string")
    items = spark.createDataFrame([(9, PASSAGE), (10, "too short"), (11, None), (12, "z" * 60)], "item_id long, text string")
    found = find_passages(docs, items, block_chars=block_chars).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 9), (2, 9)}
    assert next(r["edits"] for r in found if r["doc_id"] == 1) == 0


def test_excerpts_from_any_place_of_an_item_are_found(spark):
    item = PASSAGE + " " + PASSAGE[::-1]
    docs = spark.createDataFrame([(i, f"before {item[i:i + 100]} after") for i in range(len(item) - 99)],
                                 "doc_id long, text string")
    found = find_passages(docs, spark.createDataFrame([(9, item)], "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["edits"]) for r in found) == [(i, 0) for i in range(len(item) - 99)]
    assert all(r["start"] <= 7 and r["end"] >= 107 for r in found)


def test_short_items_are_found_without_edits(spark):
    docs = spark.createDataFrame([(1, "So Seven\tWizards brew"), (2, "seven wizard brew"), (3, "2 + 2 = 4"), (4, " ")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, "seven wizards"), (8, "= 4"), (9, " "), (10, "")], "item_id long, text string")
    assert {tuple(r) for r in find_passages(docs, items).collect()} == {(1, 7, 3, 16, 0), (3, 8, 6, 9, 0)}


def test_texts_with_few_shared_characters_hold_no_passage(spark):
    rows = [(n, PASSAGE[:n]) for n in range(8, 36)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), "doc_id long, text string")
    assert find_passages(docs, spark.createDataFrame([(9, PASSAGE)], "item_id long, text string")).count() == 0


def test_licence_phrases_and_notices(spark):
    docs = spark.createDataFrame([
        (1, "All rights reserved. Some CC-BY text, all RIGHTS reserved"), (2, "Released under the MIT License."),
        (3, "under the GNU General Public License, version 3"), (4, None), (5, "rights reserved all")],
        "doc_id long, text string")
    rows = {r["doc_id"]: r for r in find_licences(docs).collect()}
    assert (rows[1]["n_base"], rows[1]["first_word"], rows[1]["last_word"]) == (3, 0, 7)
    assert rows[1]["base_labels"] == ["cc-by", "reserved"]
    assert rows[2]["base_labels"] == [] and rows[2]["labels"] == ["mit"] and rows[2]["score"] == 1.0
    assert rows[3]["base_labels"] == ["gpl"] and "gpl-3.0" in rows[3]["labels"]
    assert rows[4]["n_words"] == 0 and rows[5]["n_base"] == 0 and rows[5]["score"] == 0.0


def test_every_place_of_a_notice_is_given(spark):
    notice = "one two three four five six seven eight nine ten"
    text = f"a {notice} b c One two three four, x, six seven eight nine ten. All rights reserved"
    found = find_licences(spark.createDataFrame([(1, text)], "doc_id long, text string"), notices={notice: "n"})
    assert [tuple(s) for s in found.first()["spans"]] == [
        ("n", 1, 11, 1.0), ("n", 13, 23, 0.9), ("reserved", 23, 26, 1.0)]


def test_runs_of_repetitive_notices_are_chained_whole(spark):
    notice = "one two three four " + "a b c d " * 200 + "five six seven eight"
    docs = spark.createDataFrame([(1, "one two three four x a b c d x five six seven eight")], "doc_id long, text string")
    assert find_licences(docs, phrases={}, notices={notice: "long"}).first()["score"] == 12 / 808


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 7), "abc"[i % 3] if i % 10 else None) for i in range(300)] + [(1000, "w " * 900, "d")]
    mix = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).cache()
    sources = {r["source"]: r for r in mix.groupBy("source").agg(
        F.first("target").alias("target"), F.first("source_size").alias("size"), F.sum("taken").alias("taken")).collect()}
    assert all(abs(r["taken"] - r["target"]) <= 0.5 for r in sources.values())
    assert all(r["target"] <= 3 * r["size"] for r in sources.values())
    assert abs(sum(r["target"] for r in sources.values()) - sum(r["size"] for r in sources.values())) < 1e-6
    assert mix.where("taken > 3 * size").count() == 0
