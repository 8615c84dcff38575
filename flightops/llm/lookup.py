"""Find which 64-bit keys of a block of documents also occur in other blocks.

Documents are dealt into blocks of bounded size by a hash of their id.  Each
block asks once for each of its distinct keys, so a key that fills a third of
the corpus costs one question per block, not one per occurrence.  Questions are
packed arrays, dealt by key range; the answers go back to the blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
ASK = "bucket int, block int, keys binary, ranks binary"
ANSWER = "block int, keys binary"
TOTAL = "block int, keys binary, totals binary"
NO_RANK = np.iinfo(np.int64).max


def block_count(docs: DataFrame, text: Column, block_bytes: int = BLOCK_BYTES) -> int:
    """Blocks needed for the whole text at about `block_bytes` each."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return int(total // block_bytes) + 1


def in_blocks(docs: DataFrame, doc_id: str, text: str, *more: Column,
              block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """`block`, `id` and `text` of every row, and the number of blocks.

    Rows with the same id share a block.  Rows without an id are dealt by
    their text, so that many of them do not meet in one block.
    """
    blocks = block_count(docs, F.col(text), block_bytes)
    key = F.xxhash64(F.col(doc_id).cast("long"), F.when(F.col(doc_id).isNull(), F.col(text)))
    return docs.select(F.pmod(key, F.lit(blocks)).cast("int").alias("block"),
                       F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"), *more), blocks


def ranks_of(ids: pa.ChunkedArray) -> np.ndarray:
    """Ids as ranks; rows without an id come last."""
    return np.asarray(ids.fill_null(NO_RANK).combine_chunks()).astype(np.int64)


def by_range(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets that sorted `keys` fall into, and where the keys of each begin."""
    width = np.uint64((1 << 64) // buckets + 1) if buckets > 1 else np.uint64(0)
    of_key = keys // width if width else np.zeros(len(keys), np.uint64)
    starts = np.flatnonzero(np.r_[True, of_key[1:] != of_key[:-1]]) if len(keys) else np.empty(0, int)
    return of_key[starts].astype(np.int64), starts


def questions(block: int, keys: np.ndarray, ranks: np.ndarray, buckets: int,
              first_bucket: int = 0, both_ends: bool = False) -> pa.Table:
    """Rows that ask for `keys`.

    Of equal keys the lowest rank stands for the block, or the lowest and the
    highest with `both_ends`.  `first_bucket` keeps questions of another kind apart.
    """
    order = np.lexsort((ranks, keys))
    keys, ranks = keys[order], ranks[order]
    sent = np.ones(len(keys), bool)
    sent[1:] = keys[1:] != keys[:-1]
    if both_ends:
        first = np.flatnonzero(sent)
        last = np.r_[first[1:], len(keys)][:len(first)] - 1
        sent[last[ranks[last] != ranks[first]]] = True
    keys, ranks = keys[sent], ranks[sent]
    names, starts = by_range(keys, buckets)
    return pa.table({
        "bucket": pa.array(names + first_bucket, pa.int32()),
        "block": pa.array([block] * len(names), pa.int32()),
        "keys": pa.array([k.tobytes() for k in np.split(keys, starts[1:])] if len(names) else [], pa.binary()),
        "ranks": pa.array([r.tobytes() for r in np.split(ranks, starts[1:])] if len(names) else [], pa.binary()),
    })


def _gather(asked: pa.Table, rank_type=np.int64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, ranks and blocks of all questions of a bucket, sorted by key and rank."""
    packed = asked["keys"].to_pylist()
    keys = np.frombuffer(b"".join(packed), np.uint64)
    ranks = np.frombuffer(b"".join(asked["ranks"].to_pylist()), rank_type)
    blocks = np.repeat(np.asarray(asked["block"]), [len(k) // 8 for k in packed])
    order = np.lexsort((blocks, ranks, keys))
    return keys[order], ranks[order], blocks[order]


def _answers(blocks: np.ndarray, keys: np.ndarray) -> pa.Table:
    order = np.argsort(blocks, kind="stable")
    blocks, keys = blocks[order], keys[order]
    names, at = np.unique(blocks, return_index=True)
    return pa.table({
        "block": pa.array(names, pa.int32()),
        "keys": pa.array([k.tobytes() for k in np.split(keys, at[1:])] if len(names) else [], pa.binary()),
    })


def shared(asked: pa.Table) -> pa.Table:
    """Answers for one bucket: the keys that more than one block asked for."""
    keys, _, blocks = _gather(asked)
    same = keys[1:] == keys[:-1]
    hit = np.zeros(len(keys), bool)
    hit[1:] |= same
    hit[:-1] |= same
    return _answers(blocks[hit], keys[hit])


def varied(asked: pa.Table) -> pa.Table:
    """Answers for one bucket: the keys that were asked with different 32-bit ranks."""
    keys, ranks, blocks = _gather(asked, np.uint32)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, int)
    ends = np.r_[starts[1:], len(keys)].astype(int)
    hit = np.repeat(ranks[starts] != ranks[ends - 1], ends - starts)
    return _answers(blocks[hit], keys[hit])


def earlier(asked: pa.Table) -> pa.Table:
    """Answers for one bucket: the keys that another block has at a lower rank."""
    keys, _, blocks = _gather(asked)
    hit = np.zeros(len(keys), bool)
    hit[1:] = keys[1:] == keys[:-1]
    return _answers(blocks[hit], keys[hit])


def summed(asked: pa.Table) -> pa.Table:
    """Answers for one bucket: the sum of each key's 32-bit ranks over all blocks, where above 1."""
    keys, counts, blocks = _gather(asked, np.uint32)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, int)
    sums = np.add.reduceat(counts, starts, dtype=np.int64) if len(keys) else counts.astype(np.int64)
    totals = np.repeat(sums, np.diff(np.r_[starts, len(keys)]))
    order = np.argsort(blocks, kind="stable")
    order = order[totals[order] > 1]
    names, at = np.unique(blocks[order], return_index=True)
    return pa.table({
        "block": pa.array(names, pa.int32()),
        **{name: pa.array([v.tobytes() for v in np.split(values[order], at[1:])] if len(names) else [], pa.binary())
           for name, values in (("keys", keys), ("totals", totals))}})


def shared_elsewhere(asked: DataFrame) -> DataFrame:
    """For each block, its keys that some other block has as well."""
    return asked.groupBy("bucket").applyInArrow(shared, ANSWER)


def earlier_elsewhere(asked: DataFrame) -> DataFrame:
    """For each block, its keys that another block has at a lower rank."""
    return asked.groupBy("bucket").applyInArrow(earlier, ANSWER)


def answered(answers: pa.Table) -> np.ndarray:
    """Sorted keys of the answers that one block got."""
    return np.sort(np.frombuffer(b"".join(answers["keys"].drop_null().to_pylist()), np.uint64))


def in_order(block: pa.Table) -> pa.Table:
    """Rows by id, then text: the order in which repeats count as later."""
    return block.take(pc.sort_indices(block, [("id", "ascending"), ("text", "ascending")]))


def contains(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return sorted_keys[at] == keys
