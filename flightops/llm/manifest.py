"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

The rows of each source, in order of doc_id, are the leaves of a tree in which
every three neighbours have one parent; the roots of the sources, in order of
source, are the leaves of a last tree.  A manifest stores all levels as rows
that know their parent.  A recursive query then climbs from every leaf of a copy
of the data, hashing it with its stored siblings: it reaches the manifest's root
only if the row is unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightops.llm.stage import stored
from flightops.operators.ordering import global_row_number

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 3
#: A node's id is its level, shifted by LEVEL bits, and its place in the level.
LEVEL = 48
#: First level of the tree over all sources.
SOURCES = 40
#: Levels that each leaf climbs alone; what lies above is climbed once for all leaves below.
REACH = 5
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"


def digest_of(parts: Column) -> Column:
    """SHA-256 of binary digests, written as lower-case hexadecimal text."""
    return F.unhex(F.sha2(F.lower(F.hex(parts)).cast("binary"), 256))


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """SHA-256 of a row: each field as its size in bytes, a colon and its value, or - if null."""
    parts = [F.coalesce(F.concat(F.octet_length(F.col(f).cast("string")).cast("string"), F.lit(":"),
                                 F.col(f).cast("string")), F.lit("-")) for f in fields]
    return F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256))


@dataclass
class Manifest:
    """Stored leaves, nodes and subroots of a dataset, and its root."""

    leaves: DataFrame
    nodes: DataFrame
    subroots: DataFrame
    root: str | None
    root_id: int | None


def _levels(leaves: DataFrame, most: int, base: int) -> tuple[DataFrame, list[DataFrame]]:
    """Roots of the trees over `leaves`, and the stored runs of each level.

    `leaves` has id, tree, place (from 0), size (of its level) and digest; the
    largest tree has `most`.
    """
    level, runs, roots = leaves, [], [leaves.where("size = 1")]
    while most > 1:
        base, most = base + 1, -(-most // FANOUT)
        kids = F.array_sort(F.collect_list(F.struct("place", "id", "digest")))
        above = level.where("size > 1").groupBy("tree", F.floor(F.col("place") / FANOUT).alias("up")).agg(
            kids.alias("kids"), F.ceil(F.first("size") / FANOUT).alias("size"))
        joined = F.aggregate("kids", F.lit(b""), lambda all_, kid: F.concat(all_, kid["digest"]))
        runs.append(stored(above.select(
            (F.lit(base << LEVEL) + F.col("tree") + F.col("up")).alias("id"), "tree", F.col("up").alias("place"), "size",
            digest_of(joined).alias("digest"), "kids"), "level"))
        level = runs[-1].drop("kids")
        roots.append(level.where("size = 1"))
    return reduce(DataFrame.union, roots), runs


def _nodes(run: DataFrame) -> DataFrame:
    """The children of each run: id, parent, and the digests of the siblings before and after."""
    def beside(later: bool) -> Column:
        return F.aggregate(
            F.filter("kids", lambda k: k["place"] > F.col("kid.place") if later else k["place"] < F.col("kid.place")),
            F.lit(b""), lambda all_, k: F.concat(all_, k["digest"]))
    return run.select(F.col("id").alias("parent"), "kids", F.explode("kids").alias("kid")).select(
        "kid.id", "parent", beside(False).alias("before"), beside(True).alias("after"))


def build_manifest(docs: DataFrame) -> Manifest:
    """Build and store all levels over the rows of `docs` (FIELDS; other columns do not count).

    Rows of one source that share a doc_id, or have none, are ordered by their
    digest.  An empty table has no root.
    """
    rows = stored(docs.select("doc_id", "source", leaf_digest().alias("digest")), "digests")
    numbered = stored(global_row_number(rows, [F.col(c) for c in ("source", "doc_id", "digest")], "number"), "leaves")
    # One row per source.
    trees = numbered.groupBy("source").agg((F.min("number") - 1).alias("tree"), F.count("*").alias("size")).withColumn(
        "rank", F.row_number().over(Window.orderBy("tree")) - 1)
    trees = stored(trees, "trees")
    total = trees.agg(F.count("*"), F.max("size")).first()
    own = trees.withColumnRenamed("source", "name")
    leaves = stored(numbered.join(own, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", (F.col("number") - 1).alias("id"), "tree", (F.col("number") - 1 - F.col("tree")).alias("place"), "size",
        "digest"), "leaves")
    tops, runs = _levels(leaves.drop("doc_id"), total[1] or 0, 0)
    tops = stored(tops.select("id", "tree", "digest").join(trees.select("tree", "rank"), "tree"), "subroots")
    last = tops.select("id", F.lit(0).cast("long").alias("tree"), F.col("rank").cast("long").alias("place"),
                       F.lit(total[0]).cast("long").alias("size"), "digest")
    top, more = _levels(last, total[0], SOURCES)
    root = top.select(F.lower(F.hex("digest")), "id").first() or (None, None)
    runs = [_nodes(run) for run in runs + more]
    none = docs.sparkSession.createDataFrame([], "id long, parent long, before binary, after binary")
    return Manifest(leaves, stored(reduce(DataFrame.union, runs, none), "nodes"), tops.select("tree", F.col("digest").alias("subroot")),
                    *root)


@contextmanager
def _unlimited(spark: SparkSession) -> Iterator[None]:
    """Recursive queries over any number of rows."""
    before = spark.conf.get(ROW_LIMIT, None)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        yield
    finally:
        spark.conf.unset(ROW_LIMIT) if before is None else spark.conf.set(ROW_LIMIT, before)


def _climb(starts: DataFrame, nodes: DataFrame, append: str) -> DataFrame:
    """Where each start (id, node, folded, path, ended) ends up, its digest folded with every sibling on the way.

    `append` is the SQL that adds a node's siblings to the path.
    """
    spark = starts.sparkSession
    with _unlimited(spark):
        return stored(spark.sql(f"""
            WITH RECURSIVE climb AS (
                SELECT id, node, folded, path, ended FROM {{starts}}
                UNION ALL
                SELECT c.id, n.parent, unhex(sha2(CAST(lower(hex(concat(n.before, c.folded, n.after))) AS BINARY), 256)),
                       {append}, n.ends
                FROM climb c JOIN {{nodes}} n ON c.node = n.id
            )
            SELECT id, node, folded, path FROM climb WHERE ended""", starts=starts, nodes=nodes), "climb")


def verify_copy(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Check every row of the manifest against a copy of its dataset.

    Returns doc_id, leaf, subroot and root as the manifest has them,
    proof_sha256 (digest of all siblings from leaf to root), folded_root (what
    the copy's row leads to, null if the copy lacks it) and verified.  Rows are
    found by doc_id; where several of the copy share one, the least digest counts.
    """
    limit, top = REACH << LEVEL, F.lit(manifest.root_id)
    nodes = manifest.nodes.withColumn("ends", (F.col("parent") == top) | (F.col("id") < limit) & (F.col("parent") >= limit))
    step = "struct<before: binary, after: binary>"
    high = nodes.where(F.col("id") >= limit)
    summits = high.select("id").union(docs.sparkSession.range(1).select(top.alias("id"))).select(
        "id", F.col("id").alias("node"), F.lit(None).cast("binary").alias("folded"),
        F.array().cast(f"array<{step}>").alias("path"), (F.col("id") == top).alias("ended"))
    above = _climb(summits, high, f"array_append(c.path, CAST(struct(n.before, n.after) AS {step}))").select(
        F.col("id").alias("node"), F.col("path").alias("rest"))

    found = docs.select(F.col("doc_id").alias("name"), leaf_digest().alias("digest")).groupBy("name").agg(
        F.min("digest").alias("folded"))
    leaves = manifest.leaves
    begun = leaves.join(found, F.col("doc_id").eqNullSafe(F.col("name")), "left").select(
        "id", F.col("id").alias("node"), "folded", F.lit(b"").alias("path"), (F.col("id") == top).alias("ended"))
    climbed = _climb(begun, nodes.where(F.col("id") < limit), "concat(c.path, n.before, n.after)").join(above, "node")

    def text(digest: Column) -> Column:
        return F.lower(F.hex(digest))

    siblings = F.aggregate("rest", F.col("path"), lambda all_, s: F.concat(all_, s["before"], s["after"]))
    folded = F.aggregate("rest", F.col("folded"), lambda d, s: digest_of(F.concat(s["before"], d, s["after"])))
    proofs = climbed.select("id", text(digest_of(siblings)).alias("proof_sha256"), text(folded).alias("folded_root"))
    return leaves.join(manifest.subroots, "tree").join(proofs, "id").select(
        "doc_id", text(F.col("digest")).alias("leaf"), text(F.col("subroot")).alias("subroot"),
        F.lit(manifest.root).alias("root"), "proof_sha256", "folded_root",
        F.coalesce(F.col("folded_root") == manifest.root, F.lit(False)).alias("verified"))
