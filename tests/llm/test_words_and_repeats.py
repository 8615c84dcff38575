import re

import pyarrow as pa
import pytest

from flightops.llm.repeats import remove_repeats
from flightops.llm.words import words_of


def test_words_have_equal_hashes_wherever_they_stand():
    texts = pa.array(["one  two\tThree", None, "", "two one\n", "ä"])
    words = next(words_of(texts))
    assert list(words.bounds) == [0, 3, 3, 3, 5, 6]
    assert words.hashes[0] == words.hashes[4] and words.hashes[1] == words.hashes[3]
    assert len(set(words.hashes.tolist())) == 4


@pytest.mark.parametrize("block_bytes", [60, 1 << 20])
def test_repeats_equal_a_search_of_every_window(spark, block_bytes):
    body = " ".join(f"w{i}" for i in range(30))
    texts = [body, f"x {body} y", None, "", "a " * 25, f"new\n{body[10:90]}\tend", body, "w1 w2 w3 w4 w5 w6 z"]
    rows = [(i, t) for i, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in remove_repeats(
        spark.createDataFrame(rows, "doc_id long, text string"), window=5, seed=2, block_bytes=block_bytes).collect()}
    seen = set()
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        keep = [True] * len(words)
        for a in range(len(words) - 4):
            window = tuple(words[a:a + 5])
            if window in seen:
                keep[a:a + 5] = [False] * 5
            seen.add(window)
        left = [w for w, k in zip(words, keep) if k]
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept_text"]) == (
            len(words), len(words) - len(left), " ".join(left))


def test_rows_without_an_id_come_last(spark):
    text = " ".join(f"w{i}" for i in range(20))
    rows = remove_repeats(spark.createDataFrame([(None, text), (7, text)], "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["n_removed"] for r in rows} == {None: 20, 7: 0}
