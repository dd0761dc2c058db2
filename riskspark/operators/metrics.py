"""Hold-out evaluation per run: confusion counts, classification metrics, ROC AUC.

The exact AUC needs, for every positive, the negatives scored below it. It is
computed without one task per run: scores are first reduced to distinct
values per run, then cut into order-preserving buckets. Running totals are
taken over the small per-bucket table and, within each bucket, over its own
rows, so no single window holds a whole run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Score buckets per unit of log-odds: they stay fine where scores crowd near 0 or 1.
AUC_BUCKETS = 4_096


def confusion_counts(scored: DataFrame, key: str = "run_id") -> DataFrame:
    """tp, fp, fn, tn per run over rows with a predicted class; positive means 1."""
    rows = scored.where(F.col("predicted").isNotNull())
    label, pred = F.col("label"), F.col("predicted")
    return rows.groupBy(key).agg(
        F.count_if((label == 1) & (pred == 1)).alias("tp"),
        F.count_if((label == 0) & (pred == 1)).alias("fp"),
        F.count_if((label == 1) & (pred == 0)).alias("fn"),
        F.count_if((label == 0) & (pred == 0)).alias("tn"),
    )


def _ratio(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def classification_metrics(counts: DataFrame, key: str = "run_id", *others: Column) -> DataFrame:
    """Accuracy, and precision, recall and F1 of the positive class (0 when undefined); ``others`` are further columns to keep."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    return counts.select(
        key,
        n.cast("bigint").alias("n_rows"),
        _ratio(tp + tn, n).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        *others,
    )


def _run_totals(scored: DataFrame, key: str, buckets: int) -> DataFrame:
    """Per run: n_pos, n_neg and wins (pairs ranked right, ties counting half) of rows with a probability, and the confusion counts of all."""
    p, label, predicted = F.col("probability"), F.col("label"), F.col("predicted") if "predicted" in scored.columns else F.lit(None)
    ranked = p.isNotNull() & ~F.isnan(p)
    confusion = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    groups = scored.groupBy(key, "probability").agg(
        F.count_if(ranked & (label == 1)).alias("pos"), F.count_if(ranked & (label == 0)).alias("neg"),
        *(F.count_if((label == true) & (predicted == said)).alias(name) for name, (true, said) in confusion.items()))
    bucket = F.when(p <= 0, F.lit(-(1 << 40))).when(p >= 1, F.lit(1 << 40)).otherwise(F.floor(F.ln(p / (1 - p)) * buckets)).cast("bigint")
    within = Window.partitionBy(key, "bucket").orderBy("probability").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = (groups.withColumn("bucket", bucket).withColumn("below", F.coalesce(F.sum("neg").over(within), F.lit(0)))
                  .groupBy(key, "bucket").agg(F.sum(F.col("pos") * (F.col("below") + F.col("neg") / 2.0)).alias("wins"),
                                              *(F.sum(name).alias(name) for name in ("pos", "neg", *confusion))))
    running = Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    return per_bucket.withColumn("before", F.coalesce(F.sum("neg").over(running), F.lit(0))).groupBy(key).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"), F.sum(F.col("wins") + F.col("pos") * F.col("before")).alias("wins"),
        *(F.sum(name).alias(name) for name in confusion))


def _auc() -> Column:
    n_pos, n_neg = F.col("n_pos"), F.col("n_neg")
    return F.when((n_pos > 0) & (n_neg > 0), F.col("wins") / (n_pos.cast("double") * n_neg)).alias("roc_auc")


def roc_auc(scored: DataFrame, key: str = "run_id", buckets: int = AUC_BUCKETS) -> DataFrame:
    """Exact ROC AUC per run: the share of (positive, negative) pairs ranked right, ties counting half."""
    p = F.col("probability")
    return _run_totals(scored.where(p.isNotNull() & ~F.isnan(p)), key, buckets).select(key, "n_pos", "n_neg", _auc())


def hold_out_metrics(scored: DataFrame, key: str = "run_id", buckets: int = AUC_BUCKETS) -> DataFrame:
    """Classification metrics and exact ROC AUC of every run, from one pass over its rows.

    A run without a predicted class has 0 rows and null metrics; one without
    scored rows of both labels has a null AUC.
    """
    totals = _run_totals(scored, key, buckets)
    names = ["accuracy", "precision", "recall", "f1"]
    measured = classification_metrics(totals, key, _auc())
    return measured.select(key, "n_rows", *(F.when(F.col("n_rows") > 0, F.col(name)).alias(name) for name in names), "roc_auc")


def roc_auc_approx(scored: DataFrame, key: str = "run_id", points: int = 2_000) -> DataFrame:
    """ROC AUC per run from quantile sketches of its positive and of its negative scores, wrong by about 1 / ``points`` at most.

    One grouping builds the sketches, so no row is sorted or ranked. The
    quantiles stand for their class, wherever its scores crowd; n_pos and n_neg are exact.
    """
    p, label = F.col("probability"), F.col("label")
    ranks = [(i + 0.5) / points for i in range(points)]
    sketches = scored.where(p.isNotNull() & ~F.isnan(p)).groupBy(key).agg(
        F.count_if(label == 1).alias("n_pos"), F.count_if(label == 0).alias("n_neg"),
        *(F.percentile_approx(F.when(label == value, p), ranks, 10 * points).alias(f"scores_{value}") for value in (0, 1)))
    quantiles = sketches.select(key, "n_pos", "n_neg", F.explode(F.array(*(
        F.struct(F.lit(value).alias("label"), F.col(f"scores_{value}").alias("scores")) for value in (0, 1)))).alias("q"))
    scores = quantiles.select(F.struct(key, "n_pos", "n_neg").alias("run"), "q.label", F.explode_outer("q.scores").alias("probability"))
    return _run_totals(scores, "run", AUC_BUCKETS).select("run.*", _auc())
