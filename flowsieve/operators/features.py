"""Feature vectors, uncentred scaling and feature profiles.

Features are every numeric non-identifier column in stored order; the ordered list travels
with the fitted model inside its assembler stage.
"""

from __future__ import annotations

from pyspark.ml.feature import StandardScaler, StandardScalerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsieve.sources.sinks import write_table
from flowsieve.workspace import run_dir

UNSCALED = "unscaled_features"
SCALED = "features"


def assembler(columns: list[str], out: str = UNSCALED) -> VectorAssembler:
    """Packs numeric columns into one vector; a NULL or NaN input is an error, never skipped."""
    return VectorAssembler(inputCols=list(columns), outputCol=out, handleInvalid="error")


def assemble_features(df: DataFrame, columns: list[str], out: str = UNSCALED) -> DataFrame:
    return assembler(columns, out).transform(df)


def fit_scaler(assembled: DataFrame, input_col: str = UNSCALED, output_col: str = SCALED) -> StandardScalerModel:
    """Per-feature sample standard deviation (n - 1) over every row given; no centring.

    Dividing by it keeps signs, and a constant feature scales to 0.0.
    """
    return StandardScaler(inputCol=input_col, outputCol=output_col, withMean=False, withStd=True).fit(assembled)


def scale_features(model: StandardScalerModel, assembled: DataFrame) -> DataFrame:
    """Append the scaled vector: each feature divided by its fitted deviation, not centred."""
    return model.transform(assembled)


def scaler_stats(spark: SparkSession, model: StandardScalerModel, columns: list[str]) -> DataFrame:
    """(position, feature, mean, std): the statistics a fitted scaler stores, in feature order.

    The table has one row per feature; it is built from the model's two vectors.
    """
    mean, std = model.mean.toArray(), model.std.toArray()
    rows = [(i + 1, c, float(mean[i]), float(std[i])) for i, c in enumerate(columns)]
    return spark.createDataFrame(rows, "position int, feature string, mean double, std double")


def feature_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """(position, feature, mean, std) computed by one aggregate pass; std is the sample deviation."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs.append(F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("feature"), F.avg(x).alias("mean"), F.coalesce(F.stddev_samp(x), F.lit(0.0)).alias("std")))
    return df.agg(F.array(*aggs).alias("_s")).select(F.explode("_s").alias("_s")).select("_s.*")


def as_array(vector_col: str, out: str | None = None):
    return vector_to_array(F.col(vector_col)).alias(out or vector_col)


def approx_feature_quantiles(df: DataFrame, columns: list[str], probs=(0.25, 0.5, 0.75), accuracy: int = 10_000) -> DataFrame:
    """(position, feature, q25, q50, q75): approximate quartiles of every feature in one pass.

    Each value is a value of the feature whose rank is within N / ``accuracy`` of q N.
    """
    aggs = [
        F.struct(
            F.lit(i + 1).alias("position"), F.lit(c).alias("feature"),
            F.percentile_approx(F.col(c).cast("double"), list(probs), accuracy).alias("q"),
        )
        for i, c in enumerate(columns)
    ]
    return (
        df.agg(F.array(*aggs).alias("_s"))
        .select(F.explode("_s").alias("_s"))
        .select(
            F.col("_s.position").cast("int").alias("position"), F.col("_s.feature").alias("feature"),
            *[F.col("_s.q").getItem(i).alias(f"q{int(round(p * 100))}") for i, p in enumerate(probs)],
        )
    )


def feature_drift(before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    """How far each feature's distribution moved: (position, feature, mean_before, mean_after, drift).

    Drift is the two-sample Kolmogorov-Smirnov distance, the largest difference between the shares of rows at or below
    any value. Rows are first counted by feature and value. The counts are then cut into ranges of about equal size, along
    feature and value, and running sums within a range are raised by the totals of the ranges before it, so no task ever holds a
    whole feature. Features must be finite. If a side has no rows, its means and all drifts are NULL.
    """
    def values(df: DataFrame, first: int) -> DataFrame:
        wide = df.select(*[F.col(c).cast("double").alias(str(i)) for i, c in enumerate(columns, 1)])
        long = wide.unpivot([], wide.columns, "position", "value")
        return long.groupBy(F.col("position").cast("int").alias("position"), "value").agg(
            (F.count(F.lit(1)) * first).alias("a"), (F.count(F.lit(1)) * (1 - first)).alias("b")
        )

    spark = before.sparkSession
    counts = values(before, 1).unionByName(values(after, 0)).groupBy("position", "value").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    ranged = counts.repartitionByRange("position", "value").withColumn("range", F.spark_partition_id())
    # Stored, because a row must keep its range whoever reads it.
    ranged = write_table(ranged, run_dir(spark, "feature_drift") + "/counts")

    whole = Window.partitionBy("position")
    earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("position", "range").agg(F.sum("a").alias("_a"), F.sum("b").alias("_b")).select(
        "position", "range", F.sum("_a").over(whole).alias("all_a"), F.sum("_b").over(whole).alias("all_b"),
        F.coalesce(F.sum("_a").over(earlier), F.lit(0)).alias("before_a"), F.coalesce(F.sum("_b").over(earlier), F.lit(0)).alias("before_b"),
    )
    so_far = Window.partitionBy("position", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = ranged.select("*", F.sum("a").over(so_far).alias("sum_a"), F.sum("b").over(so_far).alias("sum_b")).join(totals, ["position", "range"])
    share_a, share_b = (F.try_divide(F.col(f"before_{s}") + F.col(f"sum_{s}"), F.col(f"all_{s}")) for s in "ab")
    mean_a, mean_b = (F.try_divide(F.sum(F.col("value") * F.col(s)), F.sum(s)) for s in "ab")
    moved = sums.groupBy("position").agg(mean_a.alias("mean_before"), mean_b.alias("mean_after"), F.max(F.abs(share_a - share_b)).alias("drift"))
    names = spark.createDataFrame(list(enumerate(columns, 1)), "position int, feature string")
    return names.join(moved, "position", "left").select("position", "feature", "mean_before", "mean_after", "drift")
