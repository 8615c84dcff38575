from pyspark.sql import functions as F

from flightops.operators import evaluation

LABELS = [1, 1, 0, 0, 1, 0]
SCORES = [0.9, 0.6, 0.7, 0.2, 0.4, 0.1]


def _scored(spark):
    rows = [(y, 1 if s > 0.5 else 0, s) for y, s in zip(LABELS, SCORES)]
    return spark.createDataFrame(rows, "y_true int, y_pred int, y_proba double")


def test_performance_and_confusion(spark):
    p = evaluation.performance_summary(_scored(spark)).first()
    for m in ["accuracy", "precision", "recall", "f1"]:
        assert abs(p[m] - 2 / 3) < 1e-12
    assert abs(p["roc_auc"] - 7 / 9) < 1e-12
    cells = {(r["y_true"], r["y_pred"]): r["count"] for r in evaluation.confusion_matrix(_scored(spark)).collect()}
    assert cells == {(1, 1): 2, (0, 1): 1, (1, 0): 1, (0, 0): 2}


def test_report_and_curves(spark):
    rep = {r["label"]: r for r in evaluation.classification_report(_scored(spark)).collect()}
    assert rep["accuracy"]["support"] == 6 and rep["accuracy"]["precision"] is None
    assert abs(rep["macro avg"]["f1"] - 2 / 3) < 1e-12
    roc = evaluation.roc_curve(_scored(spark)).orderBy(F.col("threshold").desc()).collect()
    assert roc[0]["threshold"] == float("inf") and (roc[-1]["fpr"], roc[-1]["tpr"]) == (1.0, 1.0)
    assert len(roc) == 7
    fprs = [r["fpr"] for r in roc]
    assert fprs == sorted(fprs)
    pr = evaluation.pr_curve(_scored(spark)).orderBy(F.col("threshold").desc()).collect()
    assert pr[0]["precision"] == 1.0 and pr[-1]["recall"] == 1.0


def test_sweep_and_histogram(spark):
    sweep = evaluation.threshold_sweep(_scored(spark)).collect()
    assert [r["threshold"] for r in sweep] == [k / 20 for k in range(2, 20)]
    t95 = sweep[-1]
    assert (t95["precision"], t95["recall"], t95["f1"]) == (0.0, 0.0, 0.0)
    hist = evaluation.score_histogram(_scored(spark)).collect()
    assert len(hist) == 100
    per = {}
    for r in hist:
        per[r["y_true"]] = per.get(r["y_true"], 0) + r["count"]
    assert per == {0: 3, 1: 3}
    last = [r for r in hist if r["y_true"] == 1 and r["bin"] == 50][0]
    assert last["count"] == 1 and abs(last["bin_end"] - 0.9) < 1e-12
