"""Evaluation jobs over the signature-rule detector, which scores every cleaned flow.

The detector is fixed, so these jobs measure the evaluation operators themselves over all
cleaned rows; the same operators evaluate the trained forests in ``plans.training``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.scoring import attack_score as attack_score_of
from flowsieve.functions.scoring import probability_string as probability_string_of
from flowsieve.functions.scoring import probability_vector
from flowsieve.operators import evaluate as ev
from flowsieve.operators.features import UNSCALED, as_array, assemble_features as assemble, fit_scaler, scaler_stats
from flowsieve.operators.features import approx_feature_quantiles as quantiles
from flowsieve.operators.features import scale_features as scale
from flowsieve.operators.prepare import finite_flows
from flowsieve.operators.sampling import SPLIT, assign_split
from flowsieve.plans.common import cleaned, rule_scored
from flowsieve.schema import LABEL, feature_columns
from flowsieve.sources.published import publish
from flowsieve.sources.sinks import read_csv_text, write_csv
from flowsieve.workspace import run_dir


def _metric(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return ev.evaluate(rule_scored(spark, data_dir)).select(name)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metric(spark, data_dir, "accuracy")


def weighted_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metric(spark, data_dir, "weighted_precision")


def weighted_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metric(spark, data_dir, "weighted_recall")


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metric(spark, data_dir, "weighted_f1")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_matrix(rule_scored(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.classification_report(rule_scored(spark, data_dir))


def metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.metrics_summary(rule_scored(spark, data_dir), digits=4)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_curve(rule_scored(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_auc(rule_scored(spark, data_dir))


def recall_by_attack_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.flag_rates(rule_scored(spark, data_dir))


def _with_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_scored(spark, data_dir).withColumn("probability", probability_vector("score"))


def attack_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_probability(spark, data_dir).select("flow_id", LABEL, attack_score_of("probability").alias("score"))


def probability_string(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_probability(spark, data_dir).select("flow_id", probability_string_of("probability").alias("probability_str"))


def export_predictions_csv(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Test-side label, prediction and probability text written as a CSV folder and read back.

    It is published as ``predictions_csv`` of ``output``, by default a new folder of this run.
    """
    test = assign_split(_with_probability(spark, data_dir)).where(F.col(SPLIT) == "test")
    out = test.select(
        LABEL, F.col("prediction").cast("double").alias("prediction"),
        probability_string_of("probability").alias("probability_str"),
    )
    path = publish(spark, output or run_dir(spark, "export_predictions_csv"), "predictions_csv", lambda path: write_csv(out, path))
    return read_csv_text(spark, path, "label int, prediction double, probability_str string")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the duration score 1 / (1 + duration / 1000 us) from at most 1,000 bins."""
    df = cleaned(spark, data_dir)
    scored = df.select(LABEL, F.try_divide(F.lit(1.0), F.lit(1.0) + F.col("flow_duration") / F.lit(1000.0)).alias("score"))
    return ev.approx_roc_auc(scored, bins=1000)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cleaned(spark, data_dir)
    cols = feature_columns(df.schema)
    return assemble(df, cols).select("flow_id", LABEL, as_array(UNSCALED))


def _fitted_scaler(spark: SparkSession, data_dir: str):
    df = finite_flows(cleaned(spark, data_dir))
    cols = feature_columns(df.schema)
    assembled = assemble(df, cols)
    return assembled, cols, fit_scaler(assembled)


def fit_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """(position, feature, mean, std) of the scaler fitted on cleaned finite flows."""
    _, cols, model = _fitted_scaler(spark, data_dir)
    return scaler_stats(spark, model, cols)


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    assembled, _, model = _fitted_scaler(spark, data_dir)
    return scale(model, assembled).select("flow_id", LABEL, as_array("features"))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    df = finite_flows(cleaned(spark, data_dir))
    return quantiles(df, feature_columns(df.schema))
