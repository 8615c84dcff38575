"""Evaluation tables of scored rows (y_true, y_pred, y_proba).

Curves need running totals over scores in descending order; they use the
range-partitioned running sums of `ordering`, so no step funnels the rows
through one task.  Everything else is a single aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightops.operators.ordering import running_totals

SWEEP_THRESHOLDS = [k / 20 for k in range(2, 20)]
HISTOGRAM_BINS = 50


def _safe(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _counts(scored: DataFrame, positive: Column) -> DataFrame:
    yt = F.col("y_true") == 1
    return scored.agg(
        F.count_if(positive & yt).alias("tp"), F.count_if(positive & ~yt).alias("fp"),
        F.count_if(~positive & yt).alias("fn"), F.count_if(~positive & ~yt).alias("tn"),
    )


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Four cells (y_true, y_pred) with counts and share of the true class."""
    c = _counts(scored, F.col("y_pred") == 1)
    cells = F.array(*[F.struct(F.lit(t).alias("y_true"), F.lit(p).alias("y_pred"), F.col(name).alias("count"),
                               F.col(tot1).alias("__a"), F.col(tot2).alias("__b"))
                      for t, p, name, tot1, tot2 in [(0, 0, "tn", "tn", "fp"), (0, 1, "fp", "tn", "fp"),
                                                     (1, 0, "fn", "fn", "tp"), (1, 1, "tp", "fn", "tp")]])
    return c.select(F.inline(cells)).select(
        "y_true", "y_pred", "count",
        F.try_divide(F.col("count") * 100.0, (F.col("__a") + F.col("__b")).cast("double")).alias("pct_of_true"))


def classification_report(scored: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, macro and weighted means."""
    c = _counts(scored, F.col("y_pred") == 1)
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    p1, r1 = _safe(tp, tp + fp), _safe(tp, tp + fn)
    p0, r0 = _safe(tn, tn + fn), _safe(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    f1_1, f1_0 = _f1(p1, r1), _f1(p0, r0)
    total = s0 + s1
    rows = F.array(
        F.struct(F.lit("0").alias("label"), p0.alias("precision"), r0.alias("recall"), f1_0.alias("f1"), s0.alias("support")),
        F.struct(F.lit("1").alias("label"), p1.alias("precision"), r1.alias("recall"), f1_1.alias("f1"), s1.alias("support")),
        F.struct(F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), _safe(tp + tn, total).alias("f1"), total.alias("support")),
        F.struct(F.lit("macro avg").alias("label"), ((p0 + p1) / 2).alias("precision"), ((r0 + r1) / 2).alias("recall"),
                 ((f1_0 + f1_1) / 2).alias("f1"), total.alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), _safe(p0 * s0 + p1 * s1, total).alias("precision"),
                 _safe(r0 * s0 + r1 * s1, total).alias("recall"), _safe(f1_0 * s0 + f1_1 * s1, total).alias("f1"),
                 total.alias("support")),
    )
    return c.select(F.inline(rows)).select("label", "precision", "recall", "f1",
                                           F.col("support").cast("long").alias("support"))


def roc_auc(scored: DataFrame) -> DataFrame:
    """One-row ROC AUC: P(random positive scores above random negative), ties half.

    Computed from per-score class counts and a running count of negatives
    below each score (Mann-Whitney), without materialising pairs.
    """
    per = scored.groupBy("y_proba").agg(F.count_if(F.col("y_true") == 1).alias("pos"),
                                        F.count_if(F.col("y_true") != 1).alias("neg"))
    run = running_totals(per, [F.col("y_proba").asc()], {"neg_upto": F.col("neg")})
    terms = run.select((F.col("pos").cast("double") * ((F.col("neg_upto") - F.col("neg")) + F.col("neg") * 0.5)).alias("w"),
                       "pos", "neg")
    agg = terms.agg(F.sum("w").alias("w"), F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    return agg.select(F.when((F.col("p") > 0) & (F.col("n") > 0), F.col("w") / (F.col("p").cast("double") * F.col("n")))
                      .alias("roc_auc"))


def performance_summary(scored: DataFrame) -> DataFrame:
    """Accuracy, class-1 precision, recall, F1 and ROC AUC in one row."""
    c = _counts(scored, F.col("y_pred") == 1)
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    p, r = _safe(tp, tp + fp), _safe(tp, tp + fn)
    metrics = c.select(_safe(tp + tn, tp + fp + fn + tn).alias("accuracy"), p.alias("precision"),
                       r.alias("recall"), _f1(p, r).alias("f1"))
    return _attach(metrics, roc_auc(scored))


def _attach(one_row: DataFrame, other_row: DataFrame) -> DataFrame:
    """Put two single-row tables side by side (keyed join on a constant)."""
    a = one_row.withColumn("__k", F.lit(1))
    b = F.broadcast(other_row.withColumn("__k", F.lit(1)))
    return a.join(b, "__k").drop("__k")


def _curve_counts(scored: DataFrame) -> DataFrame:
    per = scored.groupBy(F.col("y_proba").alias("threshold")).agg(
        F.count_if(F.col("y_true") == 1).alias("pos"), F.count_if(F.col("y_true") != 1).alias("neg"))
    run = running_totals(per, [F.col("threshold").desc()], {"tp": F.col("pos"), "fp": F.col("neg")})
    totals = scored.agg(F.count_if(F.col("y_true") == 1).alias("P"), F.count_if(F.col("y_true") != 1).alias("N"))
    return _attach(run, totals)


def roc_curve(scored: DataFrame) -> DataFrame:
    """(threshold, fpr, tpr) at each distinct score, plus a +Infinity start row."""
    cur = _curve_counts(scored)
    pts = cur.select("threshold", F.try_divide(F.col("fp").cast("double"), F.col("N")).alias("fpr"),
                     F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("tpr"))
    start = scored.agg(F.count_if(F.col("y_true") == 1).alias("P"), F.count_if(F.col("y_true") != 1).alias("N")) \
        .select(F.lit(float("inf")).alias("threshold"),
                F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"), F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"))
    return start.unionByName(pts)


def pr_curve(scored: DataFrame) -> DataFrame:
    """(threshold, precision, recall) at each distinct score."""
    cur = _curve_counts(scored)
    return cur.select("threshold", (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                      F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("recall"))


def threshold_sweep(scored: DataFrame, thresholds: list[float] = SWEEP_THRESHOLDS) -> DataFrame:
    """Class-1 precision, recall and F1 at fixed thresholds (score >= t)."""
    yt = F.col("y_true") == 1
    aggs = []
    for i, t in enumerate(thresholds):
        pos = F.col("y_proba") >= F.lit(t)
        aggs += [F.count_if(pos & yt).alias(f"tp{i}"), F.count_if(pos & ~yt).alias(f"fp{i}"),
                 F.count_if(~pos & yt).alias(f"fn{i}")]
    wide = scored.agg(*aggs)
    rows = []
    for i, t in enumerate(thresholds):
        tp, fp, fn = F.col(f"tp{i}"), F.col(f"fp{i}"), F.col(f"fn{i}")
        p, r = _safe(tp, tp + fp), _safe(tp, tp + fn)
        rows.append(F.struct(F.lit(t).alias("threshold"), p.alias("precision"), r.alias("recall"),
                             _f1(p, r).alias("f1")))
    return wide.select(F.inline(F.array(*rows)))


def score_histogram(scored: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Per true class, counts in `bins` equal-width bins over that class's range.

    Empty bins are included: each class's range row is expanded to all bins
    and left-joined with the observed counts.
    """
    ranges = scored.groupBy("y_true").agg(F.min("y_proba").alias("__lo0"), F.max("y_proba").alias("__hi0"))
    same = F.col("__lo0") == F.col("__hi0")
    ranges = ranges.select("y_true",
                           F.when(same, F.col("__lo0") - 0.5).otherwise(F.col("__lo0")).alias("lo"),
                           F.when(same, F.col("__hi0") + 0.5).otherwise(F.col("__hi0")).alias("hi"))
    rng = F.broadcast(ranges)
    width = (F.col("hi") - F.col("lo")) / bins
    binned = scored.join(rng, "y_true").select(
        "y_true", F.least(F.floor((F.col("y_proba") - F.col("lo")) / width) + 1, F.lit(bins)).cast("int").alias("bin"))
    counts = binned.groupBy("y_true", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select("y_true", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    w = (F.col("hi") - F.col("lo")) / bins
    return grid.join(counts, ["y_true", "bin"], "left").select(
        F.col("y_true").cast("int"), "bin", (F.col("lo") + (F.col("bin") - 1) * w).alias("bin_start"),
        (F.col("lo") + F.col("bin") * w).alias("bin_end"), F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def feature_importance(coefficients: DataFrame, top_n: int = 20) -> DataFrame:
    """Top `top_n` features by |coefficient| with the direction of their effect."""
    coefs = coefficients.where(F.col("feature") != "intercept")
    order = [F.col("abs_coefficient").desc(), F.col("feature").asc()]
    w = Window.orderBy(*order)
    return coefs.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top_n).select(
        "rank", "feature", "coefficient", "abs_coefficient",
        F.when(F.col("coefficient") > 0, "increases risk").otherwise("decreases risk").alias("direction"))


def effect_groups(coefficients: DataFrame) -> DataFrame:
    """carrier / airport / time / other group of each coefficient, by name prefix."""
    f = F.col("feature")
    group = (F.when(f.startswith("carrier_"), "carrier").when(f.startswith("airport_"), "airport")
             .when(f.startswith("hour_") | f.startswith("day_of_week_") | f.startswith("month_")
                   | (f == "is_weekend"), "time").otherwise("other"))
    return coefficients.where(f != "intercept").select("feature", group.alias("group"), "coefficient")


def airport_effects(groups: DataFrame, mapping: DataFrame) -> DataFrame:
    """Airport coefficients with a readable name from the airport mapping."""
    ap = groups.where(F.col("group") == "airport").withColumn(
        "airport_code", F.regexp_replace(F.col("feature"), "^airport_", ""))
    names = mapping.select(F.col("AIRPORT_ID").cast("string").alias("airport_code"),
                           F.col("DESCRIPTION").alias("__desc"))
    return ap.join(F.broadcast(names), "airport_code", "left").select(
        "feature", "airport_code", F.coalesce(F.col("__desc"), F.col("airport_code")).alias("description"),
        "coefficient")


def risk_rankings(groups: DataFrame, airports: DataFrame, top: int = 5) -> DataFrame:
    """Five highest and lowest signed coefficients for carriers and airports."""
    carriers = groups.where(F.col("group") == "carrier").select(
        "group", "feature", F.regexp_replace(F.col("feature"), "^carrier_", "").alias("name"), "coefficient")
    aps = airports.select(F.lit("airport").alias("group"), "feature", F.col("description").alias("name"),
                          "coefficient")
    both = carriers.unionByName(aps)
    hi = Window.partitionBy("group").orderBy(F.col("coefficient").desc(), F.col("feature").asc())
    lo = Window.partitionBy("group").orderBy(F.col("coefficient").asc(), F.col("feature").asc())
    ranked = (both.withColumn("__hi", F.row_number().over(hi)).withColumn("__lo", F.row_number().over(lo)))
    highest = ranked.where(F.col("__hi") <= top).select("group", F.lit("highest").alias("direction"),
                                                        F.col("__hi").cast("int").alias("rank"), "feature", "name",
                                                        "coefficient")
    lowest = ranked.where(F.col("__lo") <= top).select("group", F.lit("lowest").alias("direction"),
                                                       F.col("__lo").cast("int").alias("rank"), "feature", "name",
                                                       "coefficient")
    return highest.unionByName(lowest)
