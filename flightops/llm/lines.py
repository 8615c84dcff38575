"""Removal of lines that an earlier document already has, up to one edit.

Deletion-neighbourhood join: two lines differ by at most one inserted, deleted
or replaced character exactly if deleting one character from one or both makes
them equal.  Every line emits its variants with one character deleted as hashed
keys; equal keys are joined, the edit distance of the joined lines is verified,
and the earliest line stays.

Only lines that can have such a partner emit variants: one edit leaves two of a
line's three parts as they are, so a line whose three two-part keys occur in no
other line has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightops.llm import lookup
from flightops.llm.stage import stored
from flightops.llm.words import POWERS, mix, prefix_sums, run_hashes

PARTS = 3
SLICE_CHARS = 1 << 20
FOUND = "block int, keys binary, line_key long, id long, line_no int, line string, parts int"
VARIANTS = "variant long, kind int, line_key long, id long, line_no int"
REPLACED, WHOLE, DELETED = 0, 1, 2


@dataclass
class Lines:
    """Lines of consecutive texts: spans of code points, hashes, each text's first line."""

    first: int
    codes: np.ndarray
    sums: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    bounds: np.ndarray

    def text(self, i: int) -> str:
        return self.codes[self.starts[i]:self.ends[i]].tobytes().decode("utf-32-le")

    def with_words(self) -> np.ndarray:
        """Whether each line has a character other than white space."""
        inside = np.r_[0, np.cumsum((self.codes != 32) & ((self.codes < 9) | (self.codes > 13)))]
        return inside[self.ends] > inside[self.starts]


def lines_of(column: pa.ChunkedArray, slice_chars: int = SLICE_CHARS) -> Iterator[Lines]:
    """Lines of a text column, a few texts at a time; null reads as empty."""
    texts, first = [], 0
    size = 0
    for i, text in enumerate(column):
        texts.append(text.as_py() or "")
        size += len(texts[-1])
        if size >= slice_chars or i == len(column) - 1:
            yield _split(first, texts)
            texts, first, size = [], i + 1, 0


def _split(first: int, texts: list[str]) -> Lines:
    codes = np.frombuffer("\n".join(texts).encode("utf-32-le"), np.uint32)
    sums = prefix_sums(codes.astype(np.uint64) + np.uint64(1))
    breaks = np.flatnonzero(codes == 10)
    starts, ends = np.r_[0, breaks + 1], np.r_[breaks, len(codes)]
    bounds = np.r_[0, np.cumsum([t.count("\n") + 1 for t in texts])]
    return Lines(first, codes, sums, starts, ends, run_hashes(sums, starts, ends), bounds)


def _part_keys(lines: Lines, at: np.ndarray) -> np.ndarray:
    """Keys of the lines `at` without one of their parts: one row for each key.

    Parts are cut by the longer line's length, so each line emits keys for
    partners of its own length and for partners one character longer.
    """
    up, down = POWERS.upto(len(lines.sums))
    start, end = lines.starts[at], lines.ends[at]
    keys = []
    for longer in (0, 1):
        length = end - start + longer
        for part in range(PARTS):
            a = start + part * length // PARTS
            b = start + (part + 1) * length // PARTS - longer
            rest = ((lines.sums[a] - lines.sums[start]) * down[start]
                    + (lines.sums[end] - lines.sums[b]) * down[b] * up[a - start])
            keys.append(mix(rest + mix((length * PARTS + part).astype(np.uint64))))
    return np.stack(keys)


def _variants(line: str) -> tuple[np.ndarray, np.ndarray]:
    """For each code point, the hash of the line without it; and the line's own hash."""
    codes = np.frombuffer(line.encode("utf-32-le"), np.uint32)
    sums = prefix_sums(codes.astype(np.uint64) + np.uint64(1))
    _, down = POWERS.upto(len(sums))
    return mix(sums[:-1] + (sums[-1] - sums[1:]) * down[1]), mix(sums[-1:])


def _emit_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The deletion neighbourhood of every line, as rows of `VARIANTS`.

    Characters are deleted only in the parts (a bit mask) beside which another
    line is equal; deleting elsewhere cannot match.
    """
    for batch in batches:
        for row in batch.to_pylist():
            shorter, whole = _variants(row["line"])
            n = len(shorter)
            at = np.concatenate([np.arange(p * n // PARTS, (p + 1) * n // PARTS)
                                 for p in range(PARTS) if row["parts"] >> p & 1] or [np.empty(0, int)])
            shorter = shorter[at]
            places = mix(shorter + mix(at.astype(np.uint64)))
            keys = np.concatenate([places, whole, np.unique(shorter)])
            kinds = np.repeat([REPLACED, WHOLE, DELETED], [len(places), 1, len(keys) - len(places) - 1])
            same = [np.full(len(keys), row[c]) for c in ("line_key", "id", "line_no")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(kinds, pa.int32()), pa.array(same[0], pa.int64()),
                 pa.array(same[1], pa.int64()), pa.array(same[2], pa.int32())],
                names=["variant", "kind", "line_key", "id", "line_no"])


def near_copies(lines: DataFrame) -> DataFrame:
    """`line_key` of the lines for which an earlier line is one edit away.

    `lines` has one row for each different line: line_key, id, line_no, line and
    the `parts` in which it may differ from another.
    Each variant keeps only its earliest lines, so a variant that very many
    lines share costs one row for each line, not a pair for each two.
    """
    variants = lines.mapInArrow(_emit_variants, VARIANTS)
    place = F.struct("id", "line_no", "line_key")
    first = variants.groupBy("variant").agg(
        F.count("*").alias("n"),
        *[F.min(F.when(F.col("kind") == k, place)).alias(f"first_{k}") for k in (REPLACED, WHOLE, DELETED)],
    ).where("n > 1").drop("n")
    partner = (F.when(F.col("kind") == REPLACED, F.col(f"first_{REPLACED}"))
               .when(F.col("kind") == WHOLE, F.col(f"first_{DELETED}"))
               .otherwise(F.col(f"first_{WHOLE}")))
    pairs = (variants.join(first, "variant").withColumn("partner", partner)
             .where(F.col("partner") < place)
             .select("line_key", F.col("partner.line_key").alias("partner_key")).distinct())
    text = lines.select("line_key", "line")
    return (pairs.join(text, "line_key")
            .join(text.select(F.col("line_key").alias("partner_key"), F.col("line").alias("partner_line")),
                  "partner_key")
            .where(F.levenshtein("line", "partner_line", 1).between(0, 1))
            .select("line_key").distinct())


def deduplicate_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      min_chars: int = 20, block_bytes: int = lookup.BLOCK_BYTES) -> DataFrame:
    """Drop every line for which an earlier line of the corpus is equal or one edit away.

    Earlier means: in a document with a smaller id, or further up in the same
    one.  Edits are inserted, deleted or replaced code points.  Lines shorter
    than `min_chars` only go if an earlier one is equal, and always stay if they
    hold no word.  Returns one row per input row: `row` (a
    struct of its other columns), `text` (the lines left, null if it was null),
    `n_lines` and `n_removed`.  Rows without an id count as last; rows that
    share an id keep the first of their common lines in the order of their texts.
    """
    others = F.struct(*[docs[c] for c in docs.columns if c != text]).alias("row")
    whole_rows, blocks = lookup.in_blocks(docs, doc_id, text, others, block_bytes=block_bytes)
    buckets = blocks // 2 + 1

    def editable(lines: Lines) -> np.ndarray:
        return lines.ends - lines.starts >= max(min_chars, PARTS)

    def repeatable(lines: Lines) -> np.ndarray:
        return editable(lines) | lines.with_words()

    def ask(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        block_no, ids = key[0].as_py(), lookup.ranks_of(block["id"])
        whole, ranks, parts, owners = ([np.empty(0, t)] for t in (np.uint64, np.int64, np.uint64, np.uint32))
        for lines in lines_of(block["text"]):
            at = np.flatnonzero(repeatable(lines))
            whole.append(lines.keys[at])
            ranks.append(ids[lines.first + np.searchsorted(lines.bounds, at, "right") - 1])
            at = np.flatnonzero(editable(lines))
            parts.append(_part_keys(lines, at).ravel())
            owners.append(np.tile(lines.keys[at].astype(np.uint32), 2 * PARTS))
        return pa.concat_tables([
            lookup.questions(block_no, np.concatenate(whole), np.concatenate(ranks), buckets),
            lookup.questions(block_no, np.concatenate(parts), np.concatenate(owners), buckets, buckets, both_ends=True)])

    def answer(key: tuple[pa.Scalar, ...], asked: pa.Table) -> pa.Table:
        return (lookup.earlier if key[0].as_py() < buckets else lookup.varied)(asked)

    def find(key: tuple[pa.Scalar, ...], block: pa.Table, answers: pa.Table) -> pa.Table:
        known, ids = lookup.answered(answers), lookup.ranks_of(block["id"])
        rows: dict[int, tuple] = {}
        gone = [np.empty(0, np.uint64)]
        for lines in lines_of(block["text"]) if len(known) else ():
            keys = lines.keys[repeatable(lines)]
            gone.append(np.unique(keys[lookup.contains(known, keys)]))
            at = np.flatnonzero(editable(lines))
            parts = _part_keys(lines, at)
            hit = lookup.contains(known, parts.ravel()).reshape(parts.shape)
            masks = (hit[:PARTS] << np.arange(PARTS)[:, None]).sum(0)
            for i, mask in zip(at[hit.any(0)], masks[hit.any(0)]):
                doc = int(np.searchsorted(lines.bounds, i, "right")) - 1
                place = (int(ids[lines.first + doc]), int(i - lines.bounds[doc]))
                line_key = int(lines.keys[i].view(np.int64))
                if line_key not in rows or place < rows[line_key][:2]:
                    rows[line_key] = (*place, lines.text(i), int(mask))
        n = len(rows)
        return pa.table({
            "block": pa.array([key[0].as_py()] * (n + 1), pa.int32()),
            "keys": pa.array([np.unique(np.concatenate(gone)).tobytes()] + [None] * n, pa.binary()),
            "line_key": pa.array([None, *rows], pa.int64()),
            "id": pa.array([None, *(r[0] for r in rows.values())], pa.int64()),
            "line_no": pa.array([None, *(r[1] for r in rows.values())], pa.int32()),
            "line": pa.array([None, *(r[2] for r in rows.values())], pa.string()),
            "parts": pa.array([None, *(r[3] for r in rows.values())], pa.int32())})

    dealt = whole_rows.drop("row").groupBy("block")
    answers = dealt.applyInArrow(ask, lookup.ASK).groupBy("bucket").applyInArrow(answer, lookup.ANSWER)
    found = stored(dealt.cogroup(answers.groupBy("block")).applyInArrow(find, FOUND), "lines")
    likely = found.where("line_key is not null")
    distinct = likely.groupBy("line_key").agg(F.min(F.struct("id", "line_no")).alias("place"),
                                              F.min("line").alias("line"), F.max("parts").alias("parts"))
    near = near_copies(distinct.select("line_key", "place.*", "line", "parts"))
    drop = found.where("keys is not null").select("block", "keys", F.lit(None).cast("long").alias("line_key")).union(
        likely.join(near, "line_key", "left_semi").select("block", F.lit(None).cast("binary"), "line_key"))

    def cut(block: pa.Table, drop: pa.Table) -> pa.Table:
        near = np.asarray(drop["line_key"].drop_null().combine_chunks()).astype(np.int64).view(np.uint64)
        gone = np.sort(np.concatenate([lookup.answered(drop), near]))
        block = lookup.in_order(block)
        keys, usable, sizes = [], [], []
        for lines in lines_of(block["text"]):
            keys.append(lines.keys)
            usable.append(repeatable(lines))
            sizes.append(np.diff(lines.bounds))
        keys, usable, sizes = np.concatenate(keys), np.concatenate(usable), np.concatenate(sizes)
        earlier = np.ones(len(keys), bool)
        earlier[np.unique(keys, return_index=True)[1]] = False
        drops = usable & (earlier | lookup.contains(gone, keys))
        kept, ends = [], np.cumsum(sizes)
        for text, start, end in zip(block["text"], ends - sizes, ends):
            text = text.as_py()
            if drops[start:end].any():
                text = "\n".join(compress(text.split("\n"), ~drops[start:end]))
            kept.append(text)
        return pa.table({"row": block["row"], "text": pa.array(kept, pa.string()),
                         "n_lines": pa.array(sizes, pa.int32()),
                         "n_removed": pa.array(np.add.reduceat(drops, ends - sizes, dtype=np.int32), pa.int32())})

    schema = (T.StructType().add("row", whole_rows.schema["row"].dataType).add("text", "string")
              .add("n_lines", "integer").add("n_removed", "integer"))
    return whole_rows.groupBy("block").cogroup(drop.groupBy("block")).applyInArrow(cut, schema)


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without the lines that an earlier document has, up to one edit."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return deduplicate_lines(docs).select("row.doc_id", "n_lines", "n_removed", "text")
