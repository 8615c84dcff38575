"""Quality filter: rules vote on each document, a label model weighs the votes.

Everything is a column expression, evaluated in one pass over the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.llm.expressions import bind
from flightops.llm.label_model import fit_label_model, vote_patterns
from flightops.llm.stage import stored

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
WINDOW = 5


def _covered(windows: Column) -> Column:
    """Words covered by the windows that occur twice or more."""
    placed = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))

    def repeated(entries: Column) -> Column:
        again = F.filter(entries, lambda e, i: (e["w"] == F.get(entries, i - 1)["w"])
                         | (e["w"] == F.get(entries, i + 1)["w"]))
        return F.sort_array(F.transform(again, lambda e: e["i"]))

    def total(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.coalesce(F.least(F.lit(WINDOW), F.get(places, i + 1) - p),
                                                            F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    return bind(bind(placed, repeated), total)


def repeated_words(words: Column) -> Column:
    """Words in runs of WINDOW words that the text has twice or more."""
    def of_hashes(h: Column) -> Column:
        starts = F.when(F.size(h) >= WINDOW, F.sequence(F.lit(0), F.size(h) - WINDOW)).otherwise(
            F.array().cast("array<int>"))
        windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))
        return bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(_covered(w)))

    return bind(F.transform(words, lambda w: F.xxhash64(w)), of_hashes)


def text_statistics(text: Column) -> Column:
    """Struct of the counts that rules vote on."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))

    def count(words: Column) -> Column:
        joined = F.array_join(words, "")
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(joined).cast("long").alias("word_chars"),
            F.regexp_count(joined, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            F.regexp_count(joined, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
            (F.length(joined) - F.length(F.replace(joined, F.lit("!"), F.lit("")))).cast("long").alias("n_shouts"))

    return bind(F.array_remove(F.split(text, SPACE, -1), ""), count)


def _vote(value: Column, good: float, bad: float) -> Column:
    """1 up to `good`, -1 beyond `bad`, 0 between."""
    return F.when(value <= good, 1).when(value > bad, -1).otherwise(0)


def quality_votes() -> dict[str, Column]:
    """Votes for (1) or against (-1) a document, from the columns of `text_statistics`."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    length = F.col("word_chars") / words
    return {
        "few_symbols": _vote(F.col("n_symbols") / words, 0.02, 0.1),
        "calm_tone": _vote(F.col("n_shouts") / words, 0.02, 0.1),
        "mixed_case": _vote(F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1)), 0.15, 0.4),
        "little_repetition": _vote(F.col("n_repeat_words") / words, 0.05, 0.2),
        "usual_words": F.when(length.between(3, 10), 1).when((length < 2) | (length > 15), -1).otherwise(0),
    }


def judge_documents(docs: DataFrame, text: str = "text", least: float = 0.5) -> DataFrame:
    """Decide which documents are good enough to keep.

    Returns one row per input row: `row` (a struct of all its columns), the
    counts of `text_statistics`, base_failed (under 10 words, or over 20% of
    them repeated), quality (posterior probability) and kept (quality reaches
    `least` and the base rules hold).  Null texts count as empty and fail.
    """
    counted = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                          text_statistics(F.col(text)).alias("counts")).select("row", "counts.*")
    votes = quality_votes()
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counted = stored(counted.withColumn("base_failed", failed).withColumns(votes), "quality")
    model = fit_label_model(vote_patterns(counted, list(votes)), list(votes))
    quality = model.posterior({rule: F.col(rule) for rule in votes})
    judged = counted.withColumn("quality", quality)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least)).drop(*votes)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, quality and verdict of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    counted = judge_documents(docs.select("doc_id", "text"))
    return counted.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          "base_failed", "kept", "quality")
