"""Search for benchmark passages in documents, up to a share of edits.

Q-gram lemma: a passage of n characters with at most e edits still shares
n - q + 1 - q * e of its q-grams, on diagonals at most e apart.  Documents are
scanned once; only where enough of the benchmark's q-grams stand close together
are they sorted by diagonal band and place in the item.  Every passage of an
item, wherever it starts, that reaches the lemma's bound in a band is aligned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.llm.stage import stored
from flightops.llm.words import prefix_sums, run_hashes

#: A power of two.
Q = 8
SLICE_CHARS = 1 << 17
BLOCK_CHARS = 4 << 20
#: Passages aligned at once.
ALIGNED = 1 << 12
#: Stands for places outside a text; no code point.
OUTSIDE = np.uint32(0xFFFFFFFF)
FOUND = "doc_id long, item_id long, start int, end int, edits int"


def _codes(text: str) -> np.ndarray:
    """Code points with A-Z in lower case and all white space as one kind."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).copy()
    codes[(codes >= 65) & (codes <= 90)] += 32
    codes[(codes >= 9) & (codes <= 13)] = 32
    return codes


def _grams(codes: np.ndarray) -> np.ndarray:
    """Hash of every run of Q code points."""
    sums, done = codes.astype(np.uint64), 1
    if len(codes) < Q:
        return sums[:0]
    while done < Q:
        sums = sums[:-done] * np.uint64(0x9E3779B97F4A7C15 + 2 * done) + sums[done:]
        done *= 2
    sums ^= sums >> np.uint64(32)
    sums *= np.uint64(0xD6E8FEB86659FD93)
    return sums


def _equal(known: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in `keys` and in the sorted `known` of every two equal hashes."""
    low, high = (np.searchsorted(known, keys, side) for side in ("left", "right"))
    times = high - low
    return (np.repeat(np.arange(len(keys)), times),
            np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - low, times))


@dataclass
class Passages:
    """Benchmark items of which any passage may be found, and an index of their q-grams.

    An item's passages are its runs of `sizes` characters.
    """

    items: np.ndarray
    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    sizes: np.ndarray
    edits: np.ndarray
    needed: np.ndarray
    grams: np.ndarray
    owner: np.ndarray
    offset: np.ndarray
    seen: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[int, str]], length: int, rate: float) -> Passages:
        """Index items whose passages have `length` characters, or all of a shorter item."""
        codes = [_codes(text) for _, text in items]
        lengths = np.array([len(c) for c in codes])
        sizes = np.minimum(lengths, length)
        edits = (sizes * rate).astype(int)
        grams = [_grams(c) for c in codes]
        every, owner = np.concatenate(grams), np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        offset = np.concatenate([np.arange(len(g)) for g in grams])
        order = np.argsort(every)
        seen = np.zeros(1 << 20, bool)
        seen[every >> np.uint64(44)] = True
        return cls(np.array([item for item, _ in items]), np.concatenate(codes), np.cumsum(lengths) - lengths, lengths,
                   sizes, edits, np.maximum(1, sizes - Q + 1 - Q * edits), every[order], owner[order], offset[order],
                   seen)

    def hits(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place, item and offset in the item of every q-gram that an item has too."""
        at = self._dense(np.flatnonzero(self.seen[grams >> np.uint64(44)]))
        found, entry = _equal(self.grams, grams[at])
        return at[found], self.owner[entry], self.offset[entry]

    def _dense(self, at: np.ndarray) -> np.ndarray:
        """The places that lie in a stretch with as many hits as the least bound asks for."""
        least = int(self.needed.min())
        if len(at) < least:
            return at[:0]
        reach = int(self.sizes.max() + self.edits.max())
        enough = np.flatnonzero(at[least - 1:] - at[:len(at) - least + 1] <= reach)
        covers = np.zeros(len(at) + 1, np.int64)
        np.add.at(covers, enough, 1)
        np.add.at(covers, enough + least, -1)
        keep = np.cumsum(covers[:-1]) > 0
        return at[keep]

    def likely(self, codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Text, item, least diagonal and start in the item of every passage that reaches its bound.

        Bands overlap by half, so that diagonals at most `edits` apart share one.
        """
        place, owner, offset = self.hits(_grams(codes))
        width = self.edits[owner] + 1
        band = (place - offset) // width
        keys = np.stack([np.tile(np.searchsorted(bounds, place, "right") - 1, 2), np.tile(owner, 2),
                         np.r_[band, band - 1], np.tile(offset, 2)])
        text, owner, band, offset = keys[:, np.lexsort(keys[::-1])]
        last = np.arange(len(owner)) + self.needed[owner] - 1
        first = np.flatnonzero(last < len(owner))
        last = last[first]
        near = ((text[first] == text[last]) & (owner[first] == owner[last]) & (band[first] == band[last])
                & (offset[last] - offset[first] <= self.sizes[owner[first]] - Q))
        first, last = first[near], last[near]
        text, owner, band = text[first], owner[first], band[first]
        low = np.maximum(0, offset[last] + Q - self.sizes[owner])
        high = np.minimum(offset[first], self.lengths[owner] - self.sizes[owner])
        same = (text[1:] == text[:-1]) & (owner[1:] == owner[:-1]) & (band[1:] == band[:-1])
        low[1:] = np.where(same, np.maximum(low[1:], high[:-1] + 1), low[1:])
        times = np.maximum(0, high - low + 1)
        start = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - low, times)
        return (*(np.repeat(x, times) for x in (text, owner, band * (self.edits[owner] + 1))), start)

    def find(self, codes: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
        """Text, item, start, end and edits of the passages found in joined texts."""
        text, owner, diagonal, start = self.likely(codes, bounds)
        for size in np.unique(self.sizes[owner]):
            of_size = np.flatnonzero(self.sizes[owner] == size)
            for at in np.split(of_size, range(ALIGNED, len(of_size), ALIGNED)):
                t, o, low = text[at], owner[at], diagonal[at] + start[at]
                edits = int(self.edits[o[0]])
                passages = self.codes[self.starts[o] + start[at] + np.arange(size)[:, None]]
                places = low + np.arange(size + 2 * edits + 1)[:, None]
                inside = (places >= bounds[t]) & (places < bounds[t + 1] - 1)
                regions = np.where(inside, codes[np.clip(places, 0, len(codes) - 1)], OUTSIDE)
                begin, end, fewest = align(passages, regions)
                found = np.stack([t, self.items[o], np.maximum(low + begin, bounds[t]),
                                  np.minimum(low + end, bounds[t + 1] - 1), fewest])
                yield found[:, fewest <= edits]


def align(passages: np.ndarray, regions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of the part of each region with the fewest edits to its passage, and these edits.

    Passages and regions are columns.  A part may start, and the alignment may
    run, on as many diagonals as the region has places more than the passage,
    and one.  Of equally good parts the one that starts last is taken.
    """
    width = len(regions) - len(passages) + 1
    # One number holds the edits and, below them, how far before the last diagonal the part starts.
    steps = np.arange(width, dtype=np.int32)[:, None] * width
    row = np.repeat(np.arange(width, dtype=np.int32)[::-1, None], passages.shape[1], 1)
    for i, code in enumerate(passages):
        below = row + (regions[i:i + width] != code) * np.int32(width)
        np.minimum(below[:-1], row[1:] + np.int32(width), out=below[:-1])
        row = np.minimum.accumulate(below - steps) + steps
    best = row.min(0)
    return width - 1 - best % width, len(passages) + row.argmin(0), best // width


@dataclass
class Phrases:
    """Short benchmark items, found only without edits: by the hash of their first characters, then of all."""

    items: np.ndarray
    sizes: np.ndarray
    heads: np.ndarray
    firsts: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[int, str]]) -> Phrases:
        sizes = np.array([len(text) for _, text in items])
        heads = np.minimum(sizes, Q)
        sums = prefix_sums(np.concatenate([_codes(text) for _, text in items]).astype(np.uint64) + np.uint64(1))
        starts = np.cumsum(sizes) - sizes
        firsts = run_hashes(sums, starts, starts + heads)
        order = np.argsort(firsts)
        return cls(np.array([item for item, _ in items])[order], sizes[order], heads[order], firsts[order],
                   run_hashes(sums, starts, starts + sizes)[order])

    def find(self, codes: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
        """Text, item, start, end and edits of the items found in joined texts."""
        sums = prefix_sums(codes.astype(np.uint64) + np.uint64(1))
        for head in np.unique(self.heads):
            group = np.flatnonzero(self.heads == head)
            places = np.arange(max(0, len(codes) - head + 1))
            start, entry = _equal(self.firsts[group], run_hashes(sums, places, places + head))
            entry = group[entry]
            end, text = start + self.sizes[entry], np.searchsorted(bounds, start, "right") - 1
            fits = end < bounds[text + 1]
            start, end, text, entry = start[fits], end[fits], text[fits], entry[fits]
            found = np.stack([text, self.items[entry], start, end, np.zeros_like(start)])
            yield found[:, run_hashes(sums, start, end) == self.hashes[entry]]


def _spans(found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One column for each text and item: first start and last end in the text, fewest edits."""
    text, item, start, end, edits = found = found[:, np.lexsort(found[1::-1])]
    new = np.flatnonzero(np.r_[True, (found[:2, 1:] != found[:2, :-1]).any(0)][:len(text)])
    if not len(new):
        return found
    return np.stack([text[new], item[new], np.minimum.reduceat(start, new) - bounds[text[new]],
                     np.maximum.reduceat(end, new) - bounds[text[new]], np.minimum.reduceat(edits, new)])


def _scanner(items: list[tuple[int, str]], length: int, rate: float, least: int) -> Callable:
    long = [item for item in items if len(item[1]) >= max(least, Q)]
    short = [item for item in items if len(item[1]) < max(least, Q)]
    finders = ([Passages.of(long, length, rate)] if long else []) + ([Phrases.of(short)] if short else [])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, first, size = [], 0, 0
            rows = [np.empty((5, 0), np.int64)]
            for i, text in enumerate(batch["text"]):
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= SLICE_CHARS or i == len(batch) - 1:
                    bounds = np.r_[0, np.cumsum([len(t) + 1 for t in texts])]
                    codes = _codes("\0".join(texts))
                    found = [part for finder in finders for part in finder.find(codes, bounds)]
                    if found:
                        spans = _spans(np.concatenate(found, axis=1), bounds)
                        spans[0] += first
                        rows.append(spans)
                    texts, first, size = [], i + 1, 0
            doc, *columns = np.concatenate(rows, axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(doc)),
                 *(pa.array(c, t) for c, t in zip(columns, [pa.int64()] + [pa.int32()] * 3))],
                names=["doc_id", "item_id", "start", "end", "edits"])
    return scan


def find_passages(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  length: int = 100, rate: float = 0.08, least: int = 40,
                  block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Benchmark items that documents contain, wholly or in part.

    An item counts as contained if any `length` consecutive characters of it (all
    of it, if shorter) stand in the text with at most `rate` edits a character.
    Items under `least` characters must stand there whole and without edits.
    Letter case of A-Z and the kind of white space do not matter.  Items without
    a word, and null texts, match nothing.  Returns one row per
    document and item: doc_id, item_id, the start of its first and the end of
    its last match (code points), and the fewest edits.  The benchmark is searched in blocks of
    `block_chars`, each in one pass over the documents, without a shuffle.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where(
        "text is not null")
    items = benchmark.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(F.col("item_id").cast("long"), "text")
    found, block, size = [], [], 0

    def search(block: list) -> DataFrame:
        return texts.mapInArrow(_scanner(block, length, rate, least), FOUND)

    for item in items.toLocalIterator():
        if block and size + len(item.text) > block_chars:
            found.append(stored(search(block), "passages"))
            block, size = [], 0
        block.append((item.item_id, item.text))
        size += len(item.text)
    if block:
        found.append(search(block))
    result = found[0] if found else docs.sparkSession.createDataFrame([], FOUND)
    for more in found[1:]:
        result = result.union(more)
    return result


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its place."""
    return find_passages(spark.read.parquet(f"{folder}/documents.parquet"),
                         spark.read.parquet(f"{folder}/benchmark.parquet"))
