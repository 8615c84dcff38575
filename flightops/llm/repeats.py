"""Removal of long word passages that an earlier document already has.

Seed and extend: every run of `window` words holds one anchor, the 10-word run
with the smallest hash in it, so equal windows hold equal anchors.  Blocks of
documents first ask which anchors other blocks have.  Only around those seeds
are matches extended to both sides, a window at a time, and compared by hash;
overlapping windows join into maximal repeats.  A passage found a million times
costs one question per block and never a pair.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.llm import lookup
from flightops.llm.words import Words, words_of

RESULT = "doc_id long, n_words long, n_removed long, kept_text string"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of `width` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _windows(words: Words, window: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, hash and anchor of every window of a slice of texts."""
    at, keys = words.windows(window)
    if not len(at):
        return at, keys, keys
    seeds = np.full(len(words.hashes) - seed + 1, np.iinfo(np.uint64).max, np.uint64)
    places, hashes = words.windows(seed)
    seeds[places] = hashes
    return at, keys, _smallest(seeds, window - seed + 1)[at]


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   window: int = 20, seed: int = 10,
                   block_bytes: int = lookup.BLOCK_BYTES) -> DataFrame:
    """Each document without the passages of `window` or more words seen earlier.

    A word goes if it lies in a window of `window` consecutive words whose
    sequence also starts earlier: in a document with a smaller id, or further
    up in the same one.  Returns one row per input row: doc_id, n_words,
    n_removed and kept_text (kept words joined by one space).  Null texts count
    as empty.  Rows without an id count as last; rows that share an id are
    taken in the order of their texts.  Windows compare by 64-bit hashes.
    """
    parts, blocks = lookup.in_blocks(docs, doc_id, text, block_bytes=block_bytes)
    buckets = blocks // 2 + 1

    def ask_anchors(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        found = [np.unique(_windows(w, window, seed)[2]) for w in words_of(block["text"])]
        keys = np.unique(np.concatenate(found)) if found else np.empty(0, np.uint64)
        return lookup.questions(key[0].as_py(), keys, np.zeros(len(keys), np.int64), buckets)

    def ask_windows(key: tuple[pa.Scalar, ...], block: pa.Table, shared: pa.Table) -> pa.Table:
        anchors, ids = lookup.answered(shared), lookup.ranks_of(block["id"])
        keys, ranks = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for words in words_of(block["text"]) if len(anchors) else ():
            at, hashes, seeds = _windows(words, window, seed)
            hit = lookup.contains(anchors, seeds)
            keys.append(hashes[hit])
            ranks.append(ids[words.first + np.searchsorted(words.bounds, at[hit], "right") - 1])
        return lookup.questions(key[0].as_py(), np.concatenate(keys), np.concatenate(ranks), buckets)

    def cut(key: tuple[pa.Scalar, ...], block: pa.Table, seen: pa.Table) -> pa.Table:
        block = lookup.in_order(block)
        seen = lookup.answered(seen)
        slices = [(w.first, w.bounds, *w.windows(window)) for w in words_of(block["text"])]
        keys = np.concatenate([s[3] for s in slices])
        order = np.argsort(keys, kind="stable")
        again = np.zeros(len(keys), bool)
        again[order[1:]] = keys[order[1:]] == keys[order[:-1]]
        again |= lookup.contains(seen, keys)
        n_words, n_removed, kept, done = [], [], [], 0
        texts = block["text"]
        for first, bounds, at, hashes in slices:
            hit = at[again[done:done + len(at)]]
            done += len(at)
            covers = np.zeros(bounds[-1] + 1, np.int32)
            covers[hit] += 1
            covers[hit + window] -= 1
            keep = np.cumsum(covers[:-1]) == 0
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                words = (texts[first + i].as_py() or "").encode().split()
                left = keep[a:b]
                n_words.append(b - a)
                n_removed.append(b - a - int(left.sum()))
                kept.append(b" ".join(compress(words, left)))
        return pa.table({"doc_id": block["id"], "n_words": pa.array(n_words, pa.int64()),
                         "n_removed": pa.array(n_removed, pa.int64()),
                         "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})

    dealt = parts.groupBy("block")
    anchors = lookup.shared_elsewhere(dealt.applyInArrow(ask_anchors, lookup.ASK))
    asked = dealt.cogroup(anchors.groupBy("block")).applyInArrow(ask_windows, lookup.ASK)
    seen = lookup.earlier_elsewhere(asked)
    return dealt.cogroup(seen.groupBy("block")).applyInArrow(cut, RESULT)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document as passages seen earlier, and a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed",
                                       F.sha2("kept_text", 256).alias("kept_sha256"))
