"""Classifiers for flow records, as MLlib estimators with explicit parameters.

Every estimator is seeded (42 by default): an unseeded MLlib estimator takes a seed that
changes from process to process. The fitted flow model is one ``PipelineModel``
(assembler, scaler, classifier), so it scores raw cleaned rows and carries its feature
order when saved.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsieve.operators.features import SCALED, UNSCALED, assembler, fit_scaler


def random_forest(num_trees: int = 20, max_depth: int = 5, seed: int = 42, features: str = SCALED, label: str = "label") -> RandomForestClassifier:
    """Bootstrapped Gini forest; a square-root feature subset per node; 32 bins."""
    return RandomForestClassifier(
        featuresCol=features, labelCol=label, numTrees=num_trees, maxDepth=max_depth,
        impurity="gini", maxBins=32, minInstancesPerNode=1, minInfoGain=0.0,
        featureSubsetStrategy="auto", bootstrap=True, seed=seed,
    )


def logistic_regression(features: str = SCALED, label: str = "label") -> LogisticRegression:
    """Unregularised, with intercept and internal standardisation; threshold 0.5."""
    return LogisticRegression(
        featuresCol=features, labelCol=label, regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
        standardization=True, maxIter=100, tol=1e-6, threshold=0.5,
    )


def decision_tree(max_depth: int = 5, seed: int = 42, features: str = SCALED, label: str = "label") -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        featuresCol=features, labelCol=label, maxDepth=max_depth, impurity="gini", maxBins=32,
        minInstancesPerNode=1, minInfoGain=0.0, seed=seed,
    )


def gradient_boosted_trees(max_iter: int = 20, max_depth: int = 5, seed: int = 42, features: str = SCALED, label: str = "label") -> GBTClassifier:
    """Boosted regression trees with logistic loss and step 0.1."""
    return GBTClassifier(
        featuresCol=features, labelCol=label, maxIter=max_iter, maxDepth=max_depth, lossType="logistic",
        stepSize=0.1, maxBins=32, seed=seed,
    )


def fit_flow_model(scaling_rows: DataFrame, training_rows: DataFrame, columns: list[str], classifier, scale: bool = True) -> PipelineModel:
    """Assembler, scaler fitted on ``scaling_rows`` and classifier fitted on ``training_rows``.

    The scaler and the classifier see different row sets (the scaler all prepared rows, the
    classifier the training side), so the stages are fitted one by one and joined into one
    ``PipelineModel``.
    """
    asm = assembler(columns, UNSCALED)
    if not scale:
        classifier = classifier.copy().setFeaturesCol(UNSCALED)
        return PipelineModel(stages=[asm, classifier.fit(asm.transform(training_rows))])
    scaler = fit_scaler(asm.transform(scaling_rows))
    train = scaler.transform(asm.transform(training_rows))
    return PipelineModel(stages=[asm, scaler, classifier.fit(train)])


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Append rawPrediction, probability and prediction to each row."""
    return model.transform(df)


def scored_columns() -> list:
    """raw_prediction and probability as arrays of doubles, attack_probability and prediction."""
    return [
        vector_to_array(F.col("rawPrediction")).alias("raw_prediction"),
        vector_to_array(F.col("probability")).alias("probability"),
        vector_to_array(F.col("probability")).getItem(1).alias("attack_probability"),
        F.col("prediction").cast("double").alias("prediction"),
    ]


def feature_importance(spark: SparkSession, model, columns: list[str]) -> DataFrame:
    """(position, feature, importance): impurity-based importances, which sum to 1.

    One row per feature, built from the fitted model's importance vector.
    """
    tree_model = model.stages[-1] if isinstance(model, PipelineModel) else model
    values = tree_model.featureImportances.toArray()
    rows = [(i + 1, c, float(values[i])) for i, c in enumerate(columns)]
    return spark.createDataFrame(rows, "position int, feature string, importance double")


def top_features(importances: DataFrame, k: int = 15) -> DataFrame:
    """(rank, feature, importance): the ``k`` most important features, ties by name.

    The input has one row per feature, so the single ordered window is bounded by the
    feature count.
    """
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return (
        importances.select("feature", "importance")
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("rank", "feature", "importance")
    )
