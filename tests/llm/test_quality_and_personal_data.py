import re

from pyspark.sql import functions as F

from flightops.llm.personal_data import KINDS, find_personal_data, span_list
from flightops.llm.quality import judge_documents


def test_labelled_junk_is_rejected_and_the_rest_kept(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet").withColumnRenamed("quality", "label")
    judged = judge_documents(docs).where("not base_failed").withColumn("doc_id", F.col("row.doc_id"))
    right = judged.join(labels, "doc_id").agg(F.avg((F.col("kept") == (F.col("label") == 1)).cast("int"))).first()[0]
    assert right > 0.95


def test_counts_of_odd_texts(spark):
    texts = [None, "", " \n ", "a b c d e a b c d e", "x\nx\n \n \ny", "a#b | é"]
    rows = judge_documents(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n_words long, text string"))
    got = {r["row"]["n_words"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
           for r in rows.collect()}
    assert got == {0: (0,) * 5, 1: (0,) * 5, 2: (0,) * 5, 3: (10, 10, 0, 0, 10), 4: (3, 3, 0, 1, 0),
                   5: (3, 5, 2, 0, 0)}


# Addresses and numbers below are made up for the test.
TEXTS = [None, "", "a@b.c_x@e.f a@b.c.d@e.f @x.y a@b-", "1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.004",
         "é😀 4111 1111 1111 1111 +1 (051) 555-0588 +49-30.1234567( +1+12345678", "9" * 20000 + ".a" * 20000 + "@x.y"]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(v - 9 * (v > 9) for v in values) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_spans_equal_plain_pattern_search(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r[0]: r[1] for r in find_personal_data(docs).select("doc_id", span_list(*KINDS)).collect()}
    for i, text in enumerate(TEXTS):
        assert got[i] == ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, pattern in PATTERNS.items()
                                  for m in re.finditer(pattern, text or "") if _valid(kind, m[0]))
