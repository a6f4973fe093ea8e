"""Model jobs: the prepared split, forests on both captures, one-versus-rest models on the
Syn extract, the training-size sweep and the main attack-detection job.

Every forest job starts from the same prepared table (cleaned finite flows with their
split), written once per run, so fitting, scoring and evaluation read stored rows rather
than repeating the ingest and the deduplication shuffle. The fitted model is one
``PipelineModel`` (assembler, scaler, classifier): it scores cleaned rows directly and
carries its ordered feature list when saved.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.numeric import any_infinite
from flowsieve.functions.scoring import probability_string
from flowsieve.operators import evaluate as ev
from flowsieve.operators import models as mdl
from flowsieve.operators.experiments import speedup_efficiency as run_speedups
from flowsieve.operators.features import SCALED, UNSCALED, as_array, assembler, fit_scaler, scaler_stats
from flowsieve.operators.prepare import clean_flows, drop_missing, encode_one_vs_rest, finite_flows
from flowsieve.operators.sampling import SPLIT, sample_fraction, stored_row_split, with_row_identity
from flowsieve.plans.common import LAYOUT, Prepared, prepare, read_table
from flowsieve.schema import ATTACK_TYPE, LABEL, feature_columns, float_columns
from flowsieve.sources.captures import harmonize_types
from flowsieve.sources.published import publish
from flowsieve.sources.sinks import load_model, save_model, write_csv, write_table
from flowsieve.workspace import run_dir

SCORED_COLUMNS = [LABEL, "prediction", "attack_probability"]


def _fit_forest(prepared: Prepared, num_trees: int, seed: int = 42) -> PipelineModel:
    """Scaler over all prepared rows, then a forest on the training side."""
    forest = mdl.random_forest(num_trees=num_trees, max_depth=5, seed=seed)
    return mdl.fit_flow_model(prepared.table, prepared.train, prepared.features, forest)


def _score(model: PipelineModel, rows: DataFrame, keep: tuple[str, ...] = (LABEL,)) -> DataFrame:
    """keep columns, then raw_prediction, probability, attack_probability and prediction."""
    return mdl.score(model, rows).select(*keep, *mdl.scored_columns())


# ------------------------------------------------------------ prepared split ----

def prepare_training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled feature vectors and the train/test side of every cleaned finite flow.

    Writes the prepared rows and the scaler statistics (position, feature, mean, std, in
    feature order) side by side as Parquet tables, and returns the prepared rows read back.
    """
    prepared = prepare(spark, data_dir, "prepare_training_split")
    asm = assembler(prepared.features, UNSCALED)
    assembled = asm.transform(prepared.table)
    scaler = fit_scaler(assembled)
    scaler_stats(spark, scaler, prepared.features).write.parquet(prepared.folder + "/scaler_stats")
    rows = scaler.transform(assembled).select("flow_id", "flow_start", LABEL, SPLIT, as_array(SCALED))
    return write_table(rows, prepared.folder + "/features")


# ----------------------------------------------------------------- forests ----

def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-tree forest on the training side; (label, prediction, attack_probability) per test row.

    The fitted model is saved with its feature order next to the prepared table.
    """
    prepared = prepare(spark, data_dir, "train_random_forest")
    model = _fit_forest(prepared, num_trees=20)
    save_model(model, prepared.folder + "/model")
    return _score(model, prepared.test).select(*SCORED_COLUMNS)


def score_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test row with raw votes, class probabilities and the predicted class of a 20-tree forest."""
    prepared = prepare(spark, data_dir, "score_flows")
    model = _fit_forest(prepared, num_trees=20)
    return _score(model, prepared.test, keep=("flow_id", LABEL)).select(
        "flow_id", LABEL, "raw_prediction", "probability", "prediction"
    )


def detect_attacks_forest(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The main job: prepare, fit a 5-tree forest, score the test side, report four metrics.

    Along the way it records the row counts per stage, writes the test predictions as CSV
    (label, prediction, probability_str) and saves the fitted model. These are published as
    ``row_counts``, ``predictions_csv`` and ``model`` of ``output``, by default a new folder of this run.
    """
    prepared = prepare(spark, data_dir, "detect_attacks_forest")
    folder = output or prepared.folder
    model = _fit_forest(prepared, num_trees=5)
    publish(spark, folder, "model", lambda path: save_model(model, path))
    scored = write_table(
        mdl.score(model, prepared.test).select(
            LABEL, F.col("prediction").cast("double").alias("prediction"), "probability"
        ).withColumn("probability_str", probability_string("probability")).drop("probability"),
        prepared.folder + "/test_predictions",
    )
    publish(spark, folder, "predictions_csv", lambda path: write_csv(scored, path))
    counts = spark.createDataFrame(list(prepared.counts.items()), "stage string, n bigint")
    publish(spark, folder, "row_counts", counts.write.parquet)
    return ev.metrics_summary(scored, digits=None)


def forest_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the 5-tree forest over the whole test side."""
    prepared = prepare(spark, data_dir, "forest_classification_report")
    model = _fit_forest(prepared, num_trees=5)
    return ev.classification_report(mdl.score(model, prepared.test).select(LABEL, "prediction"))


def roc_curve_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC curve of a 20-tree forest's attack probability over the whole test side."""
    prepared = prepare(spark, data_dir, "roc_curve_forest")
    model = _fit_forest(prepared, num_trees=20)
    scored = mdl.score(model, prepared.test).select(
        LABEL, vector_to_array(F.col("probability")).getItem(1).alias("score")
    )
    return ev.roc_curve(scored)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """(position, feature, importance) of a 5-tree forest, importances summing to 1."""
    prepared = prepare(spark, data_dir, "feature_importance")
    model = _fit_forest(prepared, num_trees=5)
    return mdl.feature_importance(spark, model, prepared.features)


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 most important features of the 5-tree forest, ranked."""
    return mdl.top_features(feature_importance(spark, data_dir), k=15)


def save_load_model(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Save the fitted scaler-and-forest model, load it back and prove it scores identically.

    It is published as ``model`` of ``output``, by default a new folder of this run.

    Each test row is scored by the original model and then, in the same projection, by the
    reloaded one, so the comparison is row by row without a join. Any row whose prediction or
    probabilities differ raises. The result is the reloaded model's (label, prediction, n).
    """
    prepared = prepare(spark, data_dir, "save_load_model")
    model = _fit_forest(prepared, num_trees=20)
    loaded = load_model(publish(spark, output or prepared.folder, "model", lambda path: save_model(model, path)))
    original = mdl.score(model, prepared.test).select(
        *prepared.features, LABEL,
        F.col("prediction").alias("_a_prediction"),
        vector_to_array(F.col("probability")).alias("_a_probability"),
    )
    both = mdl.score(loaded, original).select(
        LABEL, "_a_prediction", "_a_probability", "prediction",
        vector_to_array(F.col("probability")).alias("_b_probability"),
    )
    both = write_table(both, prepared.folder + "/both_scorings")
    differing = both.where(
        (F.col("_a_prediction") != F.col("prediction")) | (F.col("_a_probability") != F.col("_b_probability"))
    ).count()
    if differing:
        raise AssertionError(f"reloaded model scores {differing} test rows differently")
    return (
        both.groupBy(LABEL, "prediction")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(LABEL, F.col("prediction").cast("double").alias("prediction"), "n")
    )


# ------------------------------------------------------------- size sweep ----

def training_size_sweep(spark: SparkSession, data_dir: str, fractions=(0.25, 0.5, 0.75, 1.0)) -> DataFrame:
    """Wall time of a 5-tree forest fit on nested samples of the prepared flows.

    Features are scaled as in the main job, by deviations over all prepared rows. Each
    sample's training rows are assembled, scaled and persisted before the clock starts, so
    the time is the fit alone and not a rescan of the captures.
    """
    prepared = prepare(spark, data_dir, "training_size_sweep")
    asm = assembler(prepared.features, UNSCALED)
    scaler = fit_scaler(asm.transform(prepared.table))
    results = []
    for f in fractions:
        sample = sample_fraction(prepared.train, f)
        train = scaler.transform(asm.transform(sample)).select(LABEL, SCALED)
        train = train.persist(StorageLevel.MEMORY_AND_DISK)
        rows = train.count()
        forest = mdl.random_forest(num_trees=5, max_depth=5, seed=42)
        start = time.perf_counter()
        forest.fit(train)
        seconds = time.perf_counter() - start
        train.unpersist()
        results.append((float(f), int(rows), float(seconds)))
    return spark.createDataFrame(results, "fraction double, train_rows bigint, seconds double")


def speedup_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speedup and efficiency of every logged training run, from the run log."""
    return run_speedups(read_table(spark, data_dir, LAYOUT.run_log))


# ------------------------------------------------------------ day 1 / day 2 ----

def clean_capture(df: DataFrame) -> DataFrame:
    """One capture cleaned on its own: harmonised, then incomplete, repeated and infinite rows dropped."""
    return finite_flows(clean_flows(harmonize_types(df)))


def fit_day_model(
    spark: SparkSession, data_dir: str, job: str, num_trees: int = 20, save: bool = True
) -> tuple[PipelineModel, list[str], str]:
    """A forest fitted on every cleaned training-day row with training-day scaling.

    The cleaned day is written once and read back, so the scaler and the forest read stored
    rows. With ``save`` the model is saved under the run folder as ``model``. Returns the
    model, its feature order and the run folder.
    """
    folder = run_dir(spark, job)
    day1 = write_table(clean_capture(read_table(spark, data_dir, LAYOUT.training_day)), folder + "/day1")
    features = feature_columns(day1.schema)
    forest = mdl.random_forest(num_trees=num_trees, max_depth=5, seed=42)
    model = mdl.fit_flow_model(day1, day1, features, forest)
    if save:
        save_model(model, folder + "/model")
    return model, features, folder


def cleaned_test_day(spark: SparkSession, data_dir: str, features: list[str]) -> DataFrame:
    """The test-day capture cleaned on its own, with the training day's feature types."""
    return clean_capture(read_table(spark, data_dir, LAYOUT.test_day)).select(
        "flow_id", "flow_start", ATTACK_TYPE, LABEL, *features
    )


def train_day1_test_day2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rates per test-day attack type of a forest trained on the training day.

    Portmap never occurs on the training day, so its row shows how the forest handles an
    unseen flood.
    """
    model, features, _ = fit_day_model(spark, data_dir, "train_day1_test_day2", save=False)
    scored = mdl.score(model, cleaned_test_day(spark, data_dir, features))
    return ev.flag_rates(scored.select(ATTACK_TYPE, LABEL, "prediction"))


# ------------------------------------------------------- one-vs-rest models ----

def syn_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, list[str]]:
    """The Syn extract without incomplete or infinite rows, labelled Syn-versus-rest and split 80/20.

    The extract has no key and many identical rows, so the seeded split draws each stored row
    by the hash of its file name and row index: identical rows are split like all others, and
    the split is the same under any partitioning.
    """
    syn = read_table(spark, data_dir, LAYOUT.syn_extract)
    features = feature_columns(syn.schema)
    syn = drop_missing(with_row_identity(syn))
    syn = syn.where(~any_infinite([c for c in float_columns(syn.schema) if c in features]))
    syn = encode_one_vs_rest(syn)
    train, test = stored_row_split(syn, 0.8, 42)
    return train, test, features


def _one_vs_rest(spark: SparkSession, data_dir: str, estimator) -> DataFrame:
    train, test, features = syn_split(spark, data_dir)
    model = mdl.fit_flow_model(train, train, features, estimator, scale=False)
    return _score(model, test).select(*SCORED_COLUMNS)


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_vs_rest(spark, data_dir, mdl.logistic_regression(features=UNSCALED))


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_vs_rest(spark, data_dir, mdl.decision_tree(features=UNSCALED))


def train_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_vs_rest(spark, data_dir, mdl.gradient_boosted_trees(features=UNSCALED))


def compare_models(spark: SparkSession, data_dir: str, parallelism: int = 4) -> DataFrame:
    """Accuracy and weighted F1 of four classifiers on one shared split of the Syn extract.

    The split is written once, so all four models train and test on the same stored rows;
    their predictions are tagged and evaluated together in one grouped pass. The fits are
    independent, so up to ``parallelism`` of them are submitted at once from driver threads,
    as MLlib's own model selection does; each fit is still an ordinary distributed job.
    """
    train, test, features = syn_split(spark, data_dir)
    folder = run_dir(spark, "compare_models")
    train = write_table(train, folder + "/train")
    test = write_table(test, folder + "/test")
    estimators = {
        "Logistic Regression": mdl.logistic_regression(features=UNSCALED),
        "Decision Tree": mdl.decision_tree(features=UNSCALED),
        "Random Forest": mdl.random_forest(num_trees=20, features=UNSCALED),
        "Gradient Boosted Trees": mdl.gradient_boosted_trees(features=UNSCALED),
    }

    def fit(item):
        name, est = item
        return name, mdl.fit_flow_model(train, train, features, est, scale=False)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        models = list(pool.map(fit, estimators.items()))
    scored = None
    for name, model in models:
        part = mdl.score(model, test).select(F.lit(name).alias("model"), LABEL, "prediction")
        scored = part if scored is None else scored.unionByName(part)
    metrics = ev.evaluate(scored, by=("model",))
    return metrics.select("model", "accuracy", F.col("weighted_f1").alias("f1"))


# ------------------------------------------------------ legacy capped run ----

def capped_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job in its legacy capped form: a seeded ``randomSplit``, then unordered limits
    of 15,000 training and 5,000 test rows, a 5-tree forest and four headline metrics.

    The caps are the point of this job: it reproduces figures that were produced this way,
    with their bias (``limit`` after ``randomSplit`` keeps rows in partition order, so low
    values of the leading columns are favoured). Also reports the rows each side kept.
    """
    prepared = prepare(spark, data_dir, "capped_training_run")
    folder = prepared.folder
    rows = prepared.table.drop(SPLIT)
    features = prepared.features
    asm = assembler(features, UNSCALED)
    assembled = asm.transform(rows)
    scaler = fit_scaler(assembled)
    scaled = scaler.transform(assembled)
    train, test = scaled.randomSplit([0.8, 0.2], seed=42)
    train = write_table(train.limit(15_000).select(LABEL, SCALED), folder + "/train")
    test = write_table(test.limit(5_000).select(LABEL, SCALED), folder + "/test")
    forest = mdl.random_forest(num_trees=5, max_depth=5, seed=42).fit(train)
    metrics = ev.metrics_summary(forest.transform(test), digits=None)
    sizes = train.agg(F.count(F.lit(1)).cast("double").alias("value")).select(F.lit("train_rows").alias("metric"), "value").unionByName(
        test.agg(F.count(F.lit(1)).cast("double").alias("value")).select(F.lit("test_rows").alias("metric"), "value")
    )
    return metrics.unionByName(sizes)
