import random

import pytest

from flightops.llm.lines import deduplicate_lines


def _one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:]


@pytest.mark.parametrize("block_bytes", [200, 1 << 20])
def test_lines_equal_a_comparison_of_all_pairs(spark, block_bytes):
    rng = random.Random(3)
    letters = "abcdé "
    lines = ["".join(rng.choices(letters, k=rng.randint(3, 14))) for _ in range(30)]

    def edited(line: str) -> str:
        for _ in range(rng.choice([0, 1, 1, 2])):
            i = rng.randrange(len(line) + 1)
            line = line[:i] + rng.choice(["", rng.choice(letters)]) + line[i + rng.choice([0, 1]):]
        return line

    rows = [(i, "\n".join(edited(rng.choice(lines)) for _ in range(rng.randint(0, 8)))) for i in range(80)]
    rows[5] = (5, None)
    got = {r["doc_id"]: r["text"] for r in deduplicate_lines(
        spark.createDataFrame(rows, "doc_id long, text string"), min_chars=4, block_bytes=block_bytes)
        .select("row.doc_id", "text").collect()}
    seen: list[str] = []
    for i, text in rows:
        left = []
        for line in text.split("\n") if text is not None else []:
            known = bool(line.strip()) and line in seen
            if len(line) >= 4:
                known = known or any(len(other) >= 4 and _one_edit(line, other) for other in seen)
            seen.append(line)
            if not known:
                left.append(line)
        assert got[i] == (None if text is None else "\n".join(left))


@pytest.mark.parametrize("block_bytes", [10, 1 << 20])
def test_short_lines_go_only_as_exact_repeats(spark, block_bytes):
    docs = spark.createDataFrame([(1, "And so.\n\nAnd so.\n \n7"), (2, "And so.\n\n \nAnd no.\n7")],
                                 "doc_id long, text string")
    got = deduplicate_lines(docs, block_bytes=block_bytes).select("row.doc_id", "text", "n_removed").collect()
    assert {tuple(r) for r in got} == {(1, "And so.\n\n \n7", 1), (2, "\n \nAnd no.", 2)}


def test_clashing_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a line that is long enough", 5)], "doc_id long, text string, block int")
    assert deduplicate_lines(docs).select("row.block", "text").collect()[0][0] == 5
    assert deduplicate_lines(docs.limit(0)).count() == 0
