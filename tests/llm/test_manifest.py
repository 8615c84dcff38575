import hashlib

import pytest
from pyspark.sql import functions as F

from flightops.llm import manifest

DOCS = "doc_id long, source string, lang string, n_chars int, text string, digest string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def root_of(digests):
    while len(digests) > 1:
        digests = [sha("".join(digests[i:i + 3])) for i in range(0, len(digests), 3)]
    return digests[0]


@pytest.mark.parametrize("reach", [1, 5])
def test_only_changed_rows_fail(spark, monkeypatch, reach):
    # The texts are made up for the test.
    monkeypatch.setattr(manifest, "REACH", reach)
    rows = [(i, source, "en", len(source or ""), f"é{i}" if i % 7 else None, "x")
            for i, source in enumerate([*"a" * 29, *"b" * 4, None, "é", None, *"z" * 3])]
    docs = spark.createDataFrame(rows, DOCS)
    made = manifest.build_manifest(docs.repartition(5))
    by_source: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0])):
        fields = "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5])
        by_source.setdefault(row[1], []).append(sha(fields))
    assert made.root == root_of([root_of(leaves) for leaves in by_source.values()])
    changed = docs.withColumn("text", F.when(F.col("doc_id").isin(3, 35), "new").otherwise(F.col("text"))).where("doc_id <> 30")
    got = {r["doc_id"]: r for r in manifest.verify_copy(made, changed).collect()}
    assert {i for i, r in got.items() if not r["verified"]} == {3, 30, 35} and len(got) == len(rows)
    assert got[30]["folded_root"] is None and got[5]["folded_root"] == made.root
    assert got[4]["subroot"] == root_of(by_source["a"])


def test_small_tables(spark):
    one = spark.createDataFrame([(None, None, None, None, None, None)], DOCS)
    made = manifest.build_manifest(one)
    row = manifest.verify_copy(made, one).first()
    assert row["leaf"] == row["root"] == row["folded_root"] == sha("-----") and row["proof_sha256"] == sha("")
    same = spark.createDataFrame([(1, "a", None, 1, "t", None)] * 4, DOCS)
    assert manifest.verify_copy(manifest.build_manifest(same), same).where("verified").count() == 4
    none = one.limit(0)
    assert manifest.build_manifest(none).root is None
    assert manifest.verify_copy(manifest.build_manifest(none), one).count() == 0
