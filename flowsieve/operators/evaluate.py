"""Evaluation of scored flows, entirely as Spark aggregates.

Everything derives from one grouped count per (actual, predicted) class, checkpointed, so
the scored rows are scanned once however many metrics are asked for; the small per-class table that
follows never grows with the data. ``by`` columns (e.g. a model name) evaluate several
prediction sets in one pass.

For class c: tp is its correct predictions, support its actual rows and predicted its
predicted rows; precision = tp / predicted, recall = tp / support and
f1 = 2 tp / (support + predicted), with 0 for a zero denominator. Weighted means are
weighted by support. Classes are the union of actual and predicted values, so a class
that is never predicted (or never actual) still counts.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.workspace import ensure_checkpoint_dir

_INF = float("inf")


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def confusion_matrix(pred: DataFrame, label: str = "label", prediction: str = "prediction", by: tuple[str, ...] = ()) -> DataFrame:
    """(by..., label, prediction, n) over the union of classes, zero-filled."""
    by = tuple(by)
    lt = pred.schema[label].dataType
    pt = pred.schema[prediction].dataType
    counts = pred.groupBy(*by, label, prediction).agg(F.count(F.lit(1)).alias("n"))
    # Zero-filling works on the count table alone, which has at most classes^2 rows per
    # group: one window gathers a group's cells, one row per group expands them over every
    # (actual, predicted) pair of its classes. The scored rows are read once.
    whole = Window.partitionBy(*by) if by else Window.partitionBy()
    first = (Window.partitionBy(*by) if by else Window.partitionBy()).orderBy(label, prediction)
    cell = F.struct(F.col(label).cast("double").alias("l"), F.col(prediction).cast("double").alias("p"), F.col("n"))
    groups = (
        counts.select(*by, F.collect_list(cell).over(whole).alias("_cells"), F.row_number().over(first).alias("_rn"))
        .where(F.col("_rn") == 1)
        .withColumn(
            "_classes",
            F.array_sort(F.array_distinct(F.concat(F.transform("_cells", lambda c: c["l"]), F.transform("_cells", lambda c: c["p"])))),
        )
    )
    grid = (
        groups.select(*by, "_cells", "_classes", F.explode("_classes").alias("_l"))
        .select(*by, "_cells", "_l", F.explode("_classes").alias("_p"))
    )
    hit = F.filter("_cells", lambda c: (c["l"] == F.col("_l")) & (c["p"] == F.col("_p")))
    return grid.select(
        *by,
        F.col("_l").cast(lt).alias(label),
        F.col("_p").cast(pt).alias(prediction),
        F.aggregate(hit, F.lit(0).cast("bigint"), lambda acc, c: acc + c["n"]).alias("n"),
    )


def stored_confusion_matrix(pred: DataFrame, label: str = "label", prediction: str = "prediction", by: tuple[str, ...] = ()) -> DataFrame:
    """The confusion matrix, computed now and checkpointed to the shared checkpoint folder.

    Every report reads the matrix several times (per class, per summary row); checkpointing
    its few rows (at most classes^2 per group) means the scored rows are read once.
    """
    ensure_checkpoint_dir(pred.sparkSession)
    return confusion_matrix(pred, label, prediction, by).checkpoint(eager=True)


def class_stats(matrix: DataFrame, label: str = "label", prediction: str = "prediction", by: tuple[str, ...] = ()) -> DataFrame:
    """(by..., class, tp, support, predicted, precision, recall, f1) from a confusion matrix."""
    by = tuple(by)
    zero = F.lit(0).cast("bigint")
    same = F.col(label).cast("double") == F.col(prediction).cast("double")
    actual = matrix.select(
        *by, F.col(label).cast("double").alias("class"),
        F.when(same, F.col("n")).otherwise(zero).alias("tp"),
        F.col("n").alias("support"), zero.alias("predicted"),
    )
    predicted = matrix.select(
        *by, F.col(prediction).cast("double").alias("class"),
        zero.alias("tp"), zero.alias("support"), F.col("n").alias("predicted"),
    )
    s = actual.unionByName(predicted).groupBy(*by, "class").agg(
        F.sum("tp").alias("tp"), F.sum("support").alias("support"), F.sum("predicted").alias("predicted")
    )
    return s.select(
        *by, "class", "tp", "support", "predicted",
        _ratio(F.col("tp"), F.col("predicted")).alias("precision"),
        _ratio(F.col("tp"), F.col("support")).alias("recall"),
        _ratio(2 * F.col("tp"), F.col("support") + F.col("predicted")).alias("f1"),
    )


def headline_metrics(stats: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per group: n, accuracy, weighted_precision, weighted_recall, weighted_f1."""
    n = F.sum("support")

    def weighted(m: str) -> Column:
        return _ratio(F.sum(F.col(m) * F.col("support")), n)

    return stats.groupBy(*by).agg(
        n.alias("n"),
        _ratio(F.sum("tp"), n).alias("accuracy"),
        weighted("precision").alias("weighted_precision"),
        weighted("recall").alias("weighted_recall"),
        weighted("f1").alias("weighted_f1"),
    )


def evaluate(pred: DataFrame, label: str = "label", prediction: str = "prediction", by: tuple[str, ...] = ()) -> DataFrame:
    """Headline metrics of scored rows (one scan of the predictions)."""
    return headline_metrics(class_stats(stored_confusion_matrix(pred, label, prediction, by), label, prediction, by), by)


_METRICS = ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1")


def metrics_summary(pred: DataFrame, label: str = "label", prediction: str = "prediction", digits: int | None = 4, by: tuple[str, ...] = ()) -> DataFrame:
    """(by..., metric, value): the four headline metrics as rows, rounded half up."""
    m = evaluate(pred, label, prediction, by).select(*by, *_METRICS)
    long = m.unpivot(list(by), list(_METRICS), "metric", "value")
    value = F.round(F.col("value"), digits) if digits is not None else F.col("value")
    return long.select(*by, "metric", value.alias("value"))


def classification_report(pred: DataFrame, label: str = "label", prediction: str = "prediction", by: tuple[str, ...] = ()) -> DataFrame:
    """Per-class precision, recall, f1 and support, then 'accuracy', 'macro avg' and 'weighted avg'."""
    by = tuple(by)
    lt = pred.schema[label].dataType
    stats = class_stats(stored_confusion_matrix(pred, label, prediction, by), label, prediction, by)
    per_class = stats.select(
        *by, F.col("class").cast(lt).cast("string").alias("row"),
        "precision", "recall", "f1", F.col("support").cast("bigint").alias("support"),
        F.col("class").alias("_order"),
    )
    n = F.sum("support")
    totals = stats.groupBy(*by).agg(
        n.alias("_n"),
        _ratio(F.sum("tp"), n).alias("_acc"),
        F.avg("precision").alias("_mp"), F.avg("recall").alias("_mr"), F.avg("f1").alias("_mf"),
        _ratio(F.sum(F.col("precision") * F.col("support")), n).alias("_wp"),
        _ratio(F.sum(F.col("recall") * F.col("support")), n).alias("_wr"),
        _ratio(F.sum(F.col("f1") * F.col("support")), n).alias("_wf"),
    )
    null = F.lit(None).cast("double")
    summary = totals.select(
        *by,
        F.explode(
            F.array(
                F.struct(F.lit("accuracy").alias("row"), null.alias("precision"), null.alias("recall"), F.col("_acc").alias("f1"), F.lit(1e300).alias("_order")),
                F.struct(F.lit("macro avg").alias("row"), F.col("_mp").alias("precision"), F.col("_mr").alias("recall"), F.col("_mf").alias("f1"), F.lit(2e300).alias("_order")),
                F.struct(F.lit("weighted avg").alias("row"), F.col("_wp").alias("precision"), F.col("_wr").alias("recall"), F.col("_wf").alias("f1"), F.lit(3e300).alias("_order")),
            )
        ).alias("_s"),
        F.col("_n").cast("bigint").alias("support"),
    ).select(*by, "_s.row", "_s.precision", "_s.recall", "_s.f1", "support", "_s._order")
    return per_class.unionByName(summary).orderBy(*by, "_order").drop("_order")


def flag_rates(pred: DataFrame, group: str = "attack_type", label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per group: label, n, flagged (predicted attack) and flagged_share.

    For attack groups this is recall; for benign groups it is the false-alarm rate.
    """
    return (
        pred.groupBy(group, label)
        .agg(F.count(F.lit(1)).alias("n"), F.sum((F.col(prediction) == 1).cast("long")).alias("flagged"))
        .select(group, F.col(label).cast("int").alias(label), "n", "flagged",
                (F.col("flagged") / F.col("n")).alias("flagged_share"))
    )


# ---------------------------------------------------------------- ROC ----

def score_counts(scored: DataFrame, label: str = "label", score: str = "score", by: tuple[str, ...] = ()) -> DataFrame:
    """(by..., score, pos, neg): positives (label 1) and negatives per distinct score."""
    is_pos = (F.col(label) == 1).cast("long")
    return scored.groupBy(*by, F.col(score).cast("double").alias("score")).agg(
        F.sum(is_pos).alias("pos"), F.sum(1 - is_pos).alias("neg")
    )


def running_totals(counts: DataFrame, by: tuple[str, ...] = (), rows_per_bucket: int = 200_000, max_buckets: int = 100_000) -> DataFrame:
    """Add inclusive running sums over descending score, and the next lower score's counts.

    Adds tp and fp (positives and negatives scoring >= this score), next_pos and next_neg
    (NULL at the lowest score), and P and N, the group totals.

    The distinct scores are cut into score ranges of about ``rows_per_bucket`` rows each (by
    approximate quantiles); running sums are windowed inside each range and shifted by the
    totals of the higher ranges, so no single task sorts all distinct scores. The per-range
    table that is broadcast has one row per range, and there are at most ``max_buckets``
    ranges, so it stays a few megabytes; beyond that, ranges simply hold more scores.
    """
    by = tuple(by)
    spark = counts.sparkSession
    ensure_checkpoint_dir(spark)
    counts = counts.checkpoint(eager=True)
    distinct = counts.count()
    n_buckets = min(max_buckets, max(1, -(-distinct // rows_per_bucket)))
    if n_buckets == 1:
        b = counts.withColumn("_bucket", F.lit(0.0))
    else:
        probs = [i / n_buckets for i in range(1, n_buckets)]
        cuts = sorted(set(counts.approxQuantile("score", probs, 1.0 / (4 * n_buckets))))
        b = Bucketizer(splits=[-_INF, *cuts, _INF], inputCol="score", outputCol="_bucket", handleInvalid="keep").transform(counts)
    desc = F.col("score").desc()
    w = Window.partitionBy(*by, "_bucket").orderBy(desc)
    cum = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b = (
        b.withColumn("_tp", F.sum("pos").over(cum))
        .withColumn("_fp", F.sum("neg").over(cum))
        .withColumn("_np", F.lead("pos").over(w))
        .withColumn("_nn", F.lead("neg").over(w))
    )
    wb = Window.partitionBy(*by).orderBy(F.col("_bucket").desc())
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        b.groupBy(*by, "_bucket")
        .agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"), F.max_by(F.struct("pos", "neg"), F.col("score")).alias("_top"))
        .withColumn("_op", F.coalesce(F.sum("_bp").over(before), F.lit(0)))
        .withColumn("_on", F.coalesce(F.sum("_bn").over(before), F.lit(0)))
        .withColumn("_succ", F.lead("_top").over(wb))
        .withColumn("P", F.sum("_bp").over(Window.partitionBy(*by)))
        .withColumn("N", F.sum("_bn").over(Window.partitionBy(*by)))
        .select(*by, "_bucket", "_op", "_on", "_succ", "P", "N")
    )
    return (
        b.join(F.broadcast(ranges), on=[*by, "_bucket"])
        .select(
            *by, "score", "pos", "neg",
            (F.col("_op") + F.col("_tp")).alias("tp"),
            (F.col("_on") + F.col("_fp")).alias("fp"),
            F.coalesce(F.col("_np"), F.col("_succ.pos")).alias("next_pos"),
            F.coalesce(F.col("_nn"), F.col("_succ.neg")).alias("next_neg"),
            "P", "N",
        )
    )


def roc_curve(scored: DataFrame, label: str = "label", score: str = "score", drop_intermediate: bool = True, by: tuple[str, ...] = ()) -> DataFrame:
    """(by..., threshold, fpr, tpr): exact ROC points at each distinct score, descending.

    ``score >= threshold`` counts as positive. With ``drop_intermediate``, an interior point
    is dropped when its (fp, tp) step from the previous point equals the step to the next,
    keeping the first and last points. A point (+Infinity, 0, 0) is prepended.
    """
    by = tuple(by)
    r = running_totals(score_counts(scored, label, score, by), by)
    first = (F.col("tp") == F.col("pos")) & (F.col("fp") == F.col("neg"))
    if drop_intermediate:
        last = F.col("next_pos").isNull()
        same_step = (F.col("pos") == F.col("next_pos")) & (F.col("neg") == F.col("next_neg"))
        r = r.where(first | last | ~same_step)
    point = F.struct(
        F.col("score").alias("threshold"),
        F.try_divide(F.col("fp").cast("double"), F.col("N").cast("double")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.col("P").cast("double")).alias("tpr"),
    )
    origin = F.struct(F.lit(_INF).alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    # The highest score's row brings the origin along, so the curve is computed once.
    return r.select(*by, F.inline(F.when(first, F.array(origin, point)).otherwise(F.array(point))))


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score", by: tuple[str, ...] = ()) -> DataFrame:
    """(by..., auc): exact trapezoidal area under the ROC curve; ties count one half.

    auc = sum(neg * (2 tp - pos)) / (2 P N) with tp the inclusive running count of
    positives. NULL when either class is absent.
    """
    by = tuple(by)
    r = running_totals(score_counts(scored, label, score, by), by)
    num = F.sum(F.col("neg").cast("double") * (2.0 * F.col("tp").cast("double") - F.col("pos").cast("double")))
    p, n = F.first("P").cast("double"), F.first("N").cast("double")
    return r.groupBy(*by).agg(F.when((p > 0) & (n > 0), num / (2.0 * p * n)).alias("auc"))


def approx_roc_auc(scored: DataFrame, label: str = "label", score: str = "score", bins: int = 1000) -> DataFrame:
    """(auc, n): area under the ROC curve from at most ``bins`` score bins.

    Pairs within one bin count one half, so the error is at most half the largest share of a
    class that shares a bin without being tied. The bins are cut at quantiles of each class,
    rare or not, and every cut is a bin of its own, which keeps heavily tied scores apart from
    their neighbours. The quantiles take one pass, the aggregated table has at most ``bins`` rows.
    """
    s = scored.select(F.col(score).cast("double").alias("score"), (F.col(label) == 1).cast("long").alias("_pos"))
    per_class = (bins - 1) // 4
    shares = [i / (per_class + 1) for i in range(1, per_class + 1)]
    finite = s.where(~F.isnan("score") & (F.abs("score") < _INF))
    quantiles = finite.groupBy("_pos").agg(F.percentile_approx("score", shares, 10 * bins).alias("cuts")).collect()
    edges = {c for r in quantiles for c in r.cuts or ()}
    cuts = sorted(edges | {math.nextafter(c, _INF) for c in edges} - {_INF})
    binned = Bucketizer(splits=[-_INF, *cuts, _INF], inputCol="score", outputCol="_bin", handleInvalid="keep").transform(s)
    counts = binned.groupBy(F.col("_bin").alias("score")).agg(F.sum("_pos").alias("pos"), F.sum(1 - F.col("_pos")).alias("neg"))
    w = Window.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    r = counts.withColumn("tp", F.sum("pos").over(w))
    num = F.sum(F.col("neg").cast("double") * (2.0 * F.col("tp").cast("double") - F.col("pos").cast("double")))
    p, n = F.sum("pos").cast("double"), F.sum("neg").cast("double")
    return r.agg(F.when((p > 0) & (n > 0), num / (2.0 * p * n)).alias("auc"), (p + n).cast("bigint").alias("n"))
