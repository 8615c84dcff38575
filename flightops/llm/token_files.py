"""Documents as token ids in compact files whose blocks decode on their own.

The ids of all documents are counted first; the code made from these counts
serves all files.  Each file holds documents in ascending order of their id:

    "HIDS", size of the code lengths, the code lengths (one byte per id, deflated)
    blocks of whole documents:
        number of documents, their ids, their numbers of tokens,
        bits that every 128 tokens take, coded tokens

An index lists each block with its place and the number of tokens before it, so
that readers take blocks in any order and on any number of machines.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flightops.llm.huffman import STEP, Code, code_lengths
from flightops.llm.stage import stored
from flightops.llm.warc import _located
from flightops.llm.words import _BYTE_VALUES, prefix_sums, run_hashes, text_buffers
from flightops.session import scratch_path

MAGIC = b"HIDS"
FILE_TOKENS = 1 << 27
BLOCK_TOKENS = 1 << 20
BLOCKS_A_TASK = 32
SLICE_BYTES = 4 << 20
KNOWN_PIECES = 1 << 21
NO_ID = np.iinfo(np.int64).min
IDS = "doc_id long, n_tokens long, ids binary"
CODED = "part int, doc_id long, n_tokens long, marks binary, coded binary"
BLOCKS = "file string, part long, offset long, length long, n_tokens long"
INDEX = "file string, offset long, length long, start long, n_tokens long"
READ = "doc_id long, start long, n_tokens long, ids_crc32 long"

#: First bytes of characters that are certainly no white space.
_SOLID = np.zeros(256, bool)
_SOLID[0x21:0x7F] = _SOLID[0xC3:0xE1] = _SOLID[0xE4:] = True


class PieceIds:
    """Ids of texts, from those of their pieces, each of which is tokenized once.

    Byte-level tokenizers split texts before every blank that a word follows.
    Texts are cut at such places only, so the ids equal those of whole texts;
    with other tokenizers every text is one piece.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        splitter = self.tokenizer.pre_tokenizer
        self.cuts = type(splitter).__name__ == "ByteLevel" and splitter.use_regex and not self.tokenizer.normalizer
        self.size = self.tokenizer.get_vocab_size()
        names = self.tokenizer.get_vocab()
        self.opens = np.zeros(self.size, bool)
        self.opens[[i for name, i in names.items() if name.startswith("Ġ")]] = True
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.sizes, self.ids = np.empty(0, np.int64), np.empty(0, np.uint32)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str], group: int = 4096) -> list[np.ndarray]:
        """Ids of each piece; those with just one blank, in front, are tokenized many at a time."""
        found = []
        for at in range(0, len(pieces), group):
            part = pieces[at:at + group]
            ids = self._encode(["".join(part)])[0]
            starts = np.flatnonzero(self.opens[ids])
            joined = len(starts) == len(part) and all(p[0] == " " for p in part)
            found += np.split(ids, starts[1:]) if joined else self._encode(part)
        return found

    def of(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of consecutive texts and how many each has."""
        edge = np.zeros(len(data) + 1, bool)
        if self.cuts and len(data):
            edge[:-2] = (data[:-1] == 0x20) & _SOLID[data[1:]]
        inner = edge.copy()
        inner[offsets] = False
        edge[offsets] = True
        cuts = np.flatnonzero(edge)
        hashes = run_hashes(prefix_sums(_BYTE_VALUES[data]), cuts[:-1], cuts[1:])
        names, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_PIECES:
            self.forget()
        number = np.fromiter((self.known.get(n, -1) for n in names.tolist()), np.int64, len(names))
        new = np.flatnonzero(number < 0)
        if len(new):
            new = new[np.argsort(~inner[cuts[first[new]]], kind="stable")]
            raw = data.tobytes()
            found = self._learn([raw[cuts[i]:cuts[i + 1]].decode() for i in first[new].tolist()])
            number[new] = np.arange(len(self.known), len(self.known) + len(new))
            self.known.update(zip(names[new].tolist(), number[new].tolist()))
            self.sizes = np.concatenate([self.sizes, [len(ids) for ids in found]])
            self.ids = np.concatenate([self.ids, *found])
        sizes = self.sizes[number][place]
        begins = (np.cumsum(self.sizes) - self.sizes)[number][place]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(begins - ends[:-1], sizes)]
        return ids, np.diff(ends[np.searchsorted(cuts, offsets)])


@lru_cache(maxsize=1)
def _pieces(path: str) -> PieceIds:
    """Python workers serve many tasks; what one learnt helps the next."""
    return PieceIds(path)


def _tokenizer(path: str, end_id: int):
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        pieces = _pieces(path)
        kind = np.dtype("<u2" if pieces.size <= 1 << 16 else "<u4")
        for batch in batches:
            data, offsets = text_buffers(batch["text"])
            first = 0
            while first < len(batch):
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
                ids, sizes = pieces.of(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
                ends = np.cumsum(sizes)
                whole = np.insert(ids.astype(kind), ends, end_id).tobytes()
                cuts = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)]) * kind.itemsize
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, last - first), pa.array(sizes + 1, pa.int64()),
                     pa.array([whole[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())], pa.binary())],
                    names=["doc_id", "n_tokens", "ids"])
                first = last
    return tokenize


def _ids(column: pa.Array, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def id_counts(tokens: DataFrame, size: int, kind: np.dtype) -> np.ndarray:
    """How often each id occurs; `size` bounds what reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(_ids(batch["ids"], kind), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], names=["id", "n"])

    counts = np.zeros(size, np.int64)
    for row in tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def _coder(lengths: np.ndarray, kind: np.dtype, cuts: list[int]):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for whole in batches:
            ends = np.cumsum(np.asarray(whole["n_tokens"]))
            first = 0
            while first < len(whole):
                last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + BLOCK_TOKENS)))
                batch = whole.slice(first, last - first)
                marks, coded = code.encode(_ids(batch["ids"], kind), np.asarray(batch["n_tokens"]))
                part = np.searchsorted(cuts, np.asarray(batch["doc_id"].fill_null(NO_ID)), "right")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part, pa.int32()), batch["doc_id"], batch["n_tokens"], pa.array(marks, pa.binary()),
                     pa.array(coded, pa.binary())], names=["part", "doc_id", "n_tokens", "marks", "coded"])
                first = last
    return encode


def _writer(path: str, lengths: np.ndarray):
    """Writes the sorted documents of each part to a file; returns the places of its blocks."""
    header = zlib.compress(lengths.tobytes(), 9)
    header = MAGIC + len(header).to_bytes(4, "little") + header

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, list[dict]]]:
        rows, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if rows and (row["part"] != rows[0]["part"] or size + row["n_tokens"] > BLOCK_TOKENS):
                    yield rows[0]["part"], size, rows
                    rows, size = [], 0
                rows.append(row)
                size += row["n_tokens"]
        if rows:
            yield rows[0]["part"], size, rows

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, stream, listed = None, None, []

        def close() -> Iterator[pa.RecordBatch]:
            if stream is not None:
                stream.close()
                store.move(draft, place)
                yield pa.RecordBatch.from_pylist(listed, schema=pa.schema(
                    [("file", pa.string()), *((c, pa.int64()) for c in ("part", "offset", "length", "n_tokens"))]))

        for number, size, rows in blocks(batches):
            if number != part:
                yield from close()
                part, listed, offset = number, [], len(header)
                uri = f"{path}/part-{part:06d}.ids"
                store, place = _located(uri)
                store.create_dir(place.rsplit("/", 1)[0], recursive=True)
                draft = f"{place}.{uuid.uuid4().hex}"
                stream = store.open_output_stream(draft, compression=None)
                stream.write(header)
            names = np.array([NO_ID if r["doc_id"] is None else r["doc_id"] for r in rows], "<i8")
            block = b"".join([len(rows).to_bytes(8, "little"), names.tobytes(),
                              np.array([r["n_tokens"] for r in rows], "<i8").tobytes(),
                              *(r["marks"] for r in rows), *(r["coded"] for r in rows)])
            stream.write(block)
            listed.append({"file": uri, "part": part, "offset": offset, "length": len(block), "n_tokens": size})
            offset += len(block)
        yield from close()
    return write


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Write the documents (doc_id, text) as token files below `path`; returns the index of their blocks.

    `tokenizer` is the path of a tokenizer file.  Each document ends with
    `end_id`; null text is empty, and text that spells a special token stays
    ordinary text.  Documents without an id come first; those that share one
    are neighbours, each with its own tokens.
    """
    size = Tokenizer.from_file(tokenizer).get_vocab_size()
    kind = np.dtype("<u2" if size <= 1 << 16 else "<u4")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    tokens = stored(texts.mapInArrow(_tokenizer(tokenizer, end_id), IDS), "tokens", compression="zstd")
    lengths = code_lengths(id_counts(tokens, size, kind))
    parts = (int((tokens.agg(F.sum("n_tokens")).first()[0] or 0) // FILE_TOKENS)
             + docs.sparkSession.sparkContext.defaultParallelism + 1)
    shares = [i / parts for i in range(1, parts)]
    cuts = sorted(set(tokens.agg(F.percentile_approx("doc_id", shares)).first()[0] or []))
    rows = tokens.mapInArrow(_coder(lengths, kind, cuts), CODED)
    dealt = rows.repartitionById(len(cuts) + 1, F.col("part")).sortWithinPartitions("part", "doc_id")
    listed = stored(dealt.mapInArrow(_writer(path, lengths), BLOCKS), "blocks")
    # One row per file, then the blocks within each.
    files = listed.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = files.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("offset")) - F.col("n_tokens")
    index = listed.withColumn("within", within).join(before, "part").select(
        "file", "offset", "length", (F.col("before") + F.col("within")).alias("start"), "n_tokens")
    index.write.parquet(f"{path}/index")
    return docs.sparkSession.read.schema(INDEX).parquet(f"{path}/index")


def read_token_files(index: DataFrame) -> DataFrame:
    """Each document's place among all tokens, its number of tokens, and their checksum.

    The checksum is the CRC-32 of the ids as little-endian 32-bit numbers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, stream, code = None, None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["file"] != opened:
                    store, place = _located(row["file"])
                    opened, stream = row["file"], store.open_input_file(place)
                    size = int.from_bytes(stream.read_at(8, 0)[4:], "little")
                    code = Code(np.frombuffer(zlib.decompress(stream.read_at(size, 8)), np.uint8))
                names, sizes, ids = decode_block(code, stream.read_at(row["length"], row["offset"]))
                ends = np.cumsum(sizes)
                data = memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.int64(), mask=names == NO_ID), pa.array(row["start"] + ends - sizes),
                     pa.array(sizes), pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])
    tasks = index.count() // BLOCKS_A_TASK + index.sparkSession.sparkContext.defaultParallelism
    return index.repartition(tasks, "file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read, READ)


def decode_block(code: Code, block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, numbers of tokens, and all tokens of a block."""
    n = int.from_bytes(block[:8], "little")
    names, sizes = np.frombuffer(block, "<i8", 2 * n, 8).reshape(2, n)
    marked = 8 + 16 * n + 2 * int(((sizes + STEP - 1) // STEP).sum())
    return names, sizes, code.decode(sizes, block[8 + 16 * n:marked], block[marked:])


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and read every one back.

    The tokenizer is `byte_bpe_50k.json` in the folder that TOKENIZER_DIR names, unless given.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return read_token_files(write_token_files(docs, scratch_path(spark, "token-files"), tokenizer))
