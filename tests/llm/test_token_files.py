import itertools
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from flightops.llm.huffman import Code, code_lengths
from flightops.llm.token_files import PieceIds, read_token_files, write_token_files
from flightops.session import scratch_path

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES, PLAIN = PieceIds(TOKENIZER), Tokenizer.from_file(TOKENIZER)


def test_lengths_are_the_best_within_the_limit():
    counts = np.array([40, 20, 9, 5, 0, 2, 1])
    used = counts > 0
    best = min(int((counts[used] * np.array(lengths)).sum())
               for lengths in itertools.product(range(1, 5), repeat=int(used.sum()))
               if sum(2.0 ** -n for n in lengths) <= 1)
    lengths = code_lengths(counts, 4)
    assert lengths.max() == 4 and lengths[4] == 0 and int((counts * lengths).sum()) == best
    with pytest.raises(ValueError):
        code_lengths(np.ones(9, int), 3)


@settings(max_examples=50, deadline=None)
@given(st.lists(st.lists(st.integers(0, 300), max_size=400), min_size=1, max_size=8))
def test_runs_survive_coding(runs):
    ids = np.array([i for run in runs for i in run], np.uint32)
    sizes = np.array([len(run) for run in runs])
    code = Code(code_lengths(np.bincount(ids, minlength=301), 12))
    marks, coded = code.encode(ids, sizes)
    assert code.decode(sizes, b"".join(marks), b"".join(coded)).tolist() == ids.tolist()


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab1é \n\t 　'.s漢"), max_size=30), min_size=1, max_size=5))
def test_pieces_give_the_ids_of_whole_texts(texts):
    data = [t.encode() for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(d) for d in data])])
    ids, sizes = PIECES.of(np.frombuffer(b"".join(data), np.uint8), offsets)
    expected = [e.ids for e in PLAIN.encode_batch(texts, add_special_tokens=False)]
    assert sizes.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]


def test_files_hold_every_document(spark):
    # The texts are made up for the test.
    texts = [(7, "one two  two"), (3, None), (5, ""), (None, "no id"), (4, "<|endoftext|> is text"), (9, "two " * 5000),
             (3, "again")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, ids string")
    index = write_token_files(docs, scratch_path(spark, "token-test"), TOKENIZER)
    got = [tuple(r) for r in read_token_files(index).orderBy("start").collect()]
    PLAIN.encode_special_tokens = True
    left = {(i, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4").tobytes()))
            for i, t in texts for ids in [PLAIN.encode(t or "", add_special_tokens=False).ids]}
    assert {(i, n, crc) for i, _, n, crc in got} == left and len(got) == len(texts)
    assert [r[0] for r in got] == [None, 3, 3, 4, 5, 7, 9]
    assert [r[1] for r in got] == [0, *np.cumsum([r[2] for r in got])[:-1]]
    assert read_token_files(write_token_files(docs.limit(0), scratch_path(spark, "token-test"), TOKENIZER)).count() == 0
