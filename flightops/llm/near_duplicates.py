"""Groups of documents whose word shingles overlap to at least a given similarity.

MinHash signatures are banded to find candidates; a sequential Bayesian test
reads a candidate's signatures batch by batch and drops it as soon as the
posterior chance of reaching the threshold falls below a chosen miss
probability; survivors are verified on their full shingle sets.

Documents with equal sets form one class and only its first member is searched.
Members of a band bucket are first linked to the earliest one.  Where that leaves
several components, members are linked to the one whose shingles are most common
among them, then compared with members of other components.  Similar sets must
share one of their rarest shingles, so texts that only resemble the same original
never form pairs, however many there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.llm import lookup
from flightops.llm.components import connected_components
from flightops.llm.stage import stored
from flightops.llm.words import Words, mix, words_of

HASHES, BATCH = 256, 32
#: Hash functions in each band: long bands find close copies cheaply, short ones miss
#: a pair at 75% once in a million.
LONG_BAND, SHORT_BAND = 8, 5
PROFILE = "id long, n_shingles long, low long, high long, signature binary"
DEALT = "bucket int, keys binary, ids binary"
PAIRS = "a long, b long"
CROSSING = "band long, id long, component long"
RARE = "id long, n long, centrality double, shingle long, place int"
BUCKET_BYTES = 32 << 20

_SEEDS = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64)).astype(np.uint32)
_FACTORS, _SHIFTS = _SEEDS[:HASHES] | np.uint32(1), _SEEDS[HASHES:]


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's different runs of `size` words (all its words if fewer)."""
    at, hashes = words.windows(size)
    cuts = np.searchsorted(at, words.bounds)
    for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
        if b - a >= size or a == b:
            yield np.unique(hashes[cuts[i]:cuts[i + 1]])
        else:
            short = words.hashes[a:b]
            yield mix(np.array([np.bitwise_xor.reduce(mix(short + np.arange(1, b - a + 1, dtype=np.uint64)))]))


def signature(shingles: np.ndarray) -> bytes:
    """One byte of the minimum under each of HASHES hash functions."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, np.iinfo(np.uint32).max, np.uint32)
    for i in range(0, len(values), 512):
        np.minimum(least, (values[i:i + 512, None] * _FACTORS + _SHIFTS).min(0), out=least)
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8).tobytes()


def _profiler(size: int) -> Callable:
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for words in words_of(batch["text"], lower=True):
                for shingles in shingle_sets(words, size):
                    twice = mix(shingles)
                    rows.append((len(shingles), int(twice.sum(dtype=np.uint64).view(np.int64)),
                                 int(np.bitwise_xor.reduce(twice).view(np.int64)) if len(twice) else 0,
                                 signature(shingles) if len(shingles) else None))
            n, low, high, signatures = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(n, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()),
                 pa.array(signatures, pa.binary())], names=["id", "n_shingles", "low", "high", "signature"])
    return profile


def _band_keys(signatures: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    """Keys of all bands of `rows` hash functions: one row for each band."""
    values = np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(-1, HASHES)
    keys = np.zeros((HASHES // rows, len(values)), np.uint64)
    for i, key in enumerate(keys):
        for column in range(i * rows, (i + 1) * rows):
            key <<= np.uint64(8)
            key |= values[:, column]
        key[:] = mix(mix(key) + np.uint64(i + 1))
    return keys


def _to_earliest(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """Each different key with its earliest id, and a pair of that id with each other member.

    One pair for each member is enough: what it leaves in different components
    is compared afterwards.
    """
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    earliest = ids[new][np.cumsum(new) - 1]
    a, b = earliest[earliest != ids], ids[earliest != ids]
    order = np.lexsort((a, b))
    one = order[np.unique(b[order], return_index=True)[1]]
    return keys[new], ids[new], pa.table({"a": pa.array(a[one], pa.int64()), "b": pa.array(b[one], pa.int64())})


def _keys_and_ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    keys = _band_keys(batch["signature"], LONG_BAND)
    return keys.ravel(), np.tile(np.asarray(batch["id"]), len(keys))


def _link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs within each batch, which thus sends only one member for each key."""
    for batch in batches:
        yield from _to_earliest(*_keys_and_ids(batch))[2].to_batches()


def _dealer(buckets: int) -> Callable:
    """Packs each batch's band keys and their earliest ids by key range."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids, _ = _to_earliest(*_keys_and_ids(batch))
            names, starts = lookup.by_range(keys, buckets)
            if len(names):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.int32()), *(pa.array([p.tobytes() for p in np.split(x, starts[1:])], pa.binary())
                                                    for x in (keys, ids))], names=["bucket", "keys", "ids"])
    return deal


def _link_bucket(bucket: pa.Table) -> pa.Table:
    return _to_earliest(*(np.frombuffer(b"".join(bucket[c].to_pylist()), t)
                          for c, t in (("keys", np.uint64), ("ids", np.int64))))[2]


def _ranks(components: pa.ChunkedArray) -> np.ndarray:
    """32-bit hashes that tell components apart."""
    return (mix(np.asarray(components.combine_chunks()).astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)


def _varied(asked: DataFrame) -> DataFrame:
    return asked.groupBy("bucket").applyInArrow(lookup.varied, lookup.ANSWER).groupBy("block")


def crossing_bands(members: DataFrame, blocks: int) -> DataFrame:
    """Band keys that members of different components share, with all their members.

    `members` has block, id, component and signature.  Blocks first ask with
    keys alone, so ids are only sent for keys that matter.
    """
    def ask(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        keys = _band_keys(block["signature"], SHORT_BAND)
        return lookup.questions(key[0].as_py(), keys.ravel(), np.tile(_ranks(block["component"]), len(keys)),
                                blocks, both_ends=True)

    def find(block: pa.Table, answers: pa.Table) -> pa.Table:
        keys = _band_keys(block["signature"], SHORT_BAND)
        band, row = np.nonzero(lookup.contains(lookup.answered(answers), keys.ravel()).reshape(keys.shape))
        return pa.table({"band": pa.array(keys[band, row].view(np.int64), pa.int64()),
                         "id": block["id"].take(pa.array(row)), "component": block["component"].take(pa.array(row))})

    dealt = members.groupBy("block")
    return dealt.cogroup(_varied(dealt.applyInArrow(ask, lookup.ASK))).applyInArrow(find, CROSSING)


def rarest_shingles(texts: DataFrame, blocks: int, size: int, percent: int) -> DataFrame:
    """The shingles of each text that a similar one may share first, from rare to common.

    `texts` has block, id and text.  Rare means in few of these texts; `place`
    counts from 0.  A set of n shingles has at least percent * n / 100 in common with a
    similar one, so their rarest common one stands no later than the rest of n.
    `centrality` is the mean logarithm of how many texts have each shingle.
    """
    def sets_of(block: pa.Table) -> list[np.ndarray]:
        return [s for words in words_of(block["text"], lower=True) for s in shingle_sets(words, size)]

    def ask(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        keys, counts = np.unique(np.concatenate(sets_of(block)), return_counts=True)
        return lookup.questions(key[0].as_py(), keys, counts.astype(np.uint32), blocks)

    def rank(block: pa.Table, answers: pa.Table) -> pa.Table:
        keys, totals = (np.frombuffer(b"".join(answers[c].to_pylist()), t)
                        for c, t in (("keys", np.uint64), ("totals", np.int64)))
        order = np.argsort(keys)
        keys, totals = keys[order], totals[order]
        columns = [[] for _ in range(5)]
        for doc, shingles in zip(np.asarray(block["id"]), sets_of(block)):
            known = lookup.contains(keys, shingles)
            texts_with = np.ones(len(shingles), np.int64)
            texts_with[known] = totals[np.searchsorted(keys, shingles[known])]
            n, order = len(shingles), np.lexsort((shingles, texts_with))
            first = order[:n - -(-n * percent // 100) + 1] if n else order
            for column, value in zip(columns, (doc, n, np.log(texts_with[order]).mean() if n else 0.0)):
                column.append(np.full(len(first), value))
            columns[3].append(shingles[first].view(np.int64))
            columns[4].append(np.arange(len(first)))
        return pa.table({name: pa.array(np.concatenate(values), kind) for name, values, kind in zip(
            ("id", "n", "centrality", "shingle", "place"), columns,
            (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int32()))})

    dealt = texts.groupBy("block")
    totals = dealt.applyInArrow(ask, lookup.ASK).groupBy("bucket").applyInArrow(lookup.summed, lookup.TOTAL)
    return dealt.cogroup(totals.groupBy("block")).applyInArrow(rank, RARE)


def to_most_central(crossing: DataFrame, rare: DataFrame) -> DataFrame:
    """Each document with the most central one of its bands, if their components differ."""
    members = crossing.join(rare.where("place = 0").select("id", "centrality").distinct(), "id")
    centers = members.groupBy("band").agg(F.max(F.struct("centrality", "id", "component")).alias("center"))
    nearest = members.join(centers, "band").where("component <> center.component").groupBy("id").agg(
        F.max("center").alias("center"))
    return nearest.select(F.least("id", "center.id").alias("a"), F.greatest("id", "center.id").alias("b")).distinct()


def possible_pairs(rare: DataFrame, percent: int) -> DataFrame:
    """Pairs in different components that share a shingle early enough to be similar.

    Sets of n and m shingles need percent * (n + m) / (100 + percent) in common, so as many
    must follow from their rarest common one on.  `rare` has a component for each id.
    Members of a shingle's least component meet those of others, never each other.
    """
    spread = (rare.groupBy("shingle").agg(F.min("component").alias("least"), F.max("component").alias("most"))
              .where("least < most").drop("most"))
    members = rare.join(spread, "shingle")
    pairs = members.where("component > least").alias("x").join(members.alias("y"), F.expr(
        "x.shingle = y.shingle and x.component > y.component"
        f" and least(x.n - x.place, y.n - y.place) * {100 + percent} >= (x.n + y.n) * {percent}"))
    return pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def least_matches(similarity: float, miss: float) -> np.ndarray:
    """Matches needed after each batch of hashes for a pair to stay a candidate.

    With a uniform prior, the posterior chance that the match rate reaches
    `similarity` after m matches in n hashes is P(Binomial(n + 1, rate) <= m).
    """
    rate = similarity + (1 - similarity) / 256
    needed = []
    for n in range(BATCH, HASHES + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * rate ** m * (1 - rate) ** (n + 1 - m)
        needed.append(m)
    return np.array(needed)


def _pruner(similarity: float, miss: float) -> Callable:
    needed = least_matches(similarity, miss)

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, HASHES)
                          for c in ("signature", "other"))
            alive, matches = np.arange(len(batch)), np.zeros(len(batch), np.int64)
            for i, least in enumerate(needed):
                part = slice(i * BATCH, (i + 1) * BATCH)
                matches = matches + (one[alive, part] == other[alive, part]).sum(1)
                alive, matches = alive[matches >= least], matches[matches >= least]
            yield batch.select(["a", "b"]).take(pa.array(alive))
    return prune


def _verifier(size: int, percent: int) -> Callable:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = ([s for w in words_of(batch[c], lower=True) for s in shingle_sets(w, size)]
                    for c in ("text", "other"))
            linked = []
            for one, other in zip(*sets):
                both = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(both > 0 and 100 * both >= percent * (len(one) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return verify


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5,
                    percent: int = 75, miss: float = 1e-6) -> DataFrame:
    """Components of documents linked by the Jaccard similarity of their word shingles.

    Shingles are runs of `size` words with A-Z in lower case; a shorter text is
    one shingle; a text without words, or null, links with nothing.  Texts link
    if their sets overlap to `percent` or more.  Returns one row per input row:
    doc_id, n_shingles, component_id (least doc_id reached) and kept (whether
    the row is that document).  Rows that share an id count as one document.
    Rows without an id link with nothing and are kept; their component is null.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    profiles = stored(texts.mapInArrow(_profiler(size), PROFILE), "profiles")
    same = ["n_shingles", "low", "high"]
    usable = profiles.where("n_shingles > 0 and id is not null")
    classes = usable.groupBy(*same).agg(F.min("id").alias("first"), F.min("signature").alias("signature"))
    searched = stored(classes.select(F.col("first").alias("id"), "signature"), "searched")
    copies = usable.join(classes.drop("signature"), same).where("id <> first").select(
        F.col("first").alias("a"), F.col("id").alias("b"))

    def likely(pairs: DataFrame) -> DataFrame:
        return (pairs.join(searched.select(F.col("id").alias("a"), "signature"), "a")
                .join(searched.select(F.col("id").alias("b"), F.col("signature").alias("other")), "b")
                .mapInArrow(_pruner(percent / 100, miss), PAIRS))

    def texts_of(ids: DataFrame) -> DataFrame:
        # The ids are written first: Spark then knows their size, and sends a short list to the texts.
        return stored(texts.join(stored(ids.distinct(), "asked"), "id", "left_semi"), "compared")

    def verified(pairs: DataFrame, text_of: DataFrame) -> DataFrame:
        compared = (pairs.join(text_of.select(F.col("id").alias("a"), "text"), "a")
                    .join(text_of.select(F.col("id").alias("b"), F.col("text").alias("other")), "b"))
        return compared.mapInArrow(_verifier(size, percent), PAIRS)

    n_searched = searched.count()
    buckets = n_searched * (HASHES // LONG_BAND) * 16 // BUCKET_BYTES + 1
    near = searched.mapInArrow(_link_batches, PAIRS).union(
        searched.mapInArrow(_dealer(buckets), DEALT).groupBy("bucket").applyInArrow(_link_bucket, PAIRS))
    near = stored(likely(near.distinct()).groupBy("b").agg(F.min("a").alias("a")).select("a", "b"), "likely")
    # Texts are large, so those of the documents in question are picked once, then joined to both sides.
    found = connected_components(verified(near, texts_of(near.select(F.explode(F.array("a", "b")).alias("id")))))

    def with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
        return rows.join(components.withColumnRenamed("node", "id"), "id", "left").withColumn(
            "component", F.coalesce("component", "id"))

    blocks = n_searched * HASHES // lookup.BLOCK_BYTES + 1
    members = with_component(searched, found).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    crossing = stored(crossing_bands(members.select("block", "id", "component", "signature"), blocks), "crossing")
    text_of = texts_of(crossing.select("id"))
    rare = stored(rarest_shingles(*lookup.in_blocks(text_of, "id", "text"), size, percent), "rare")
    central = verified(stored(likely(to_most_central(crossing, rare)), "likely"), text_of)
    found = connected_components(found.toDF("a", "b").union(central))
    more = verified(stored(likely(possible_pairs(with_component(rare, found), percent)), "likely"), text_of)
    groups = connected_components(found.toDF("a", "b").union(more).union(copies))
    out = profiles.join(groups.withColumnRenamed("node", "id"), "id", "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
