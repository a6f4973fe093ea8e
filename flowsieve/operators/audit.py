"""Audits of features, splits and sources: what a detector's figures and its data are worth."""

from __future__ import annotations

from itertools import combinations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.operators.running import running_sums
from flowsieve.schema import ATTACK_TYPE, LABEL
from flowsieve.sources.sinks import write_table
from flowsieve.workspace import run_dir

#: A value is common if it fills more than this share of its feature, so a feature has fewer than 1,000 of them.
COMMON_SHARE = 0.001


def rank_correlation(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Spearman's correlation of every two ``columns``: (feature_a, feature_b, correlation), rounded to six decimals.

    Equal values share the mean of their ranks. The correlation is NULL if a feature has fewer than two distinct values.
    Features must be neither null nor NaN, and are compared as doubles.

    Values are ranked from their counts, so copies of a value are never sorted, and the ranks are then joined to the rows.
    Values common enough to fill a task are joined by broadcast, which their number allows; the others by a shuffle.
    """
    spark = rows.sparkSession
    places = [str(i) for i in range(len(columns))]
    folder = run_dir(spark, "rank_correlation")
    # Stored, because both joins below must see the same row numbers.
    wide = write_table(rows.select(
        F.monotonically_increasing_id().alias("row"), *[F.col(c).cast("double").alias(i) for i, c in zip(places, columns, strict=True)]
    ), folder + "/rows")
    size = wide.count()
    pairs = list(combinations(range(len(columns)), 2))
    if size < 2:
        nothing = [(columns[a], columns[b], None) for a, b in pairs]
        return spark.createDataFrame(nothing, "feature_a string, feature_b string, correlation double")

    values = wide.unpivot("row", places, "place", "value").withColumn("place", F.col("place").cast("int"))
    counts = values.groupBy("place", "value").agg(F.count(F.lit(1)).alias("n"))
    # Ranks are taken from their mean, so that sums of products stay small and exact for longer.
    rank = (2 * F.col("up_to") - F.col("n") - size) / 2
    ranks = write_table(
        running_sums(counts, ["value"], {"up_to": "n"}, by=("place",)).select("place", "value", "n", rank.alias("rank")), folder + "/ranks"
    )
    common = F.col("n") > COMMON_SHARE * size
    frequent = F.broadcast(ranks.where(common).drop("n"))
    keys = ["place", "value"]
    ranked = values.join(frequent, keys).unionByName(values.join(ranks.where(~common).drop("n"), keys))
    vectors = ranked.groupBy("row").agg(*[F.max(F.when(F.col("place") == int(i), F.col("rank"))).alias(i) for i in places])
    vectors = VectorAssembler(inputCols=places, outputCol="ranks").transform(vectors).select("ranks")
    matrix = Correlation.corr(vectors, "ranks", "pearson").first()[0].toArray()  # one number for each pair of features
    found = [(columns[a], columns[b], None if matrix[a, b] != matrix[a, b] else round(float(matrix[a, b]), 6)) for a, b in pairs]
    return spark.createDataFrame(found, "feature_a string, feature_b string, correlation double")


def leaked_rows(train: DataFrame, scored_test: DataFrame, columns: list[str]) -> DataFrame:
    """Per attack type, how many test rows equal a training row in all ``columns``, and how well both kinds are told apart.

    ``scored_test`` has the attack type, label, prediction and ``columns``. Both sides are reduced to distinct rows before they
    meet, so a flood of equal flows costs no more than one flow. Returns (attack_type, n, seen, seen_share, seen_accuracy,
    new_accuracy); an accuracy is NULL where there are no such rows.
    """
    right = (F.col("prediction") == F.col(LABEL)).cast("long")
    tests = scored_test.groupBy(*columns, ATTACK_TYPE).agg(F.count(F.lit(1)).alias("rows"), F.sum(right).alias("right"))
    known = train.select(*columns).distinct().withColumn("known", F.lit(True))
    met = tests.join(known, columns, "left").withColumn("known", F.coalesce("known", F.lit(False)))

    def total(column: str, known: bool):
        return F.coalesce(F.sum(F.when(F.col("known") == known, F.col(column))), F.lit(0))

    return met.groupBy(ATTACK_TYPE).agg(
        F.sum("rows").alias("n"), total("rows", True).alias("seen"), (total("rows", True) / F.sum("rows")).alias("seen_share"),
        F.try_divide(total("right", True), total("rows", True)).alias("seen_accuracy"),
        F.try_divide(total("right", False), total("rows", False)).alias("new_accuracy"),
    )


def source_blocklist(before: DataFrame, after: DataFrame) -> DataFrame:
    """Sources that attacked in ``before``, worst first, and what blocking them would have done to the flows of ``after``.

    Both are cleaned flows. ``stopped_share`` and ``lost_share`` are the shares of all later attacks and of all later benign
    flows that come from sources at a position or before it; they are NULL if there are no such flows. Ties go by address.
    Returns (position, source_ip, day1_attacks, day1_benign, day2_attacks, day2_benign, stopped_share, lost_share).
    """
    kinds = {"day1_attacks": (1, 1), "day1_benign": (1, 0), "day2_attacks": (2, 1), "day2_benign": (2, 0)}
    flows = before.select("source_ip", LABEL, F.lit(1).alias("day")).unionByName(after.select("source_ip", LABEL, F.lit(2).alias("day")))
    counts = flows.groupBy("source_ip").agg(*[F.count_if((F.col("day") == day) & (F.col(LABEL) == label)).alias(c) for c, (day, label) in kinds.items()])
    counts = write_table(counts, run_dir(before.sparkSession, "source_blocklist") + "/sources")
    later = counts.agg(F.sum("day2_attacks").alias("attacks"), F.sum("day2_benign").alias("benign")).first()
    listed = counts.where("day1_attacks > 0").withColumn("one", F.lit(1).cast("long"))
    sums = running_sums(listed, [F.desc("day1_attacks"), F.col("source_ip")], {"position": "one", "stopped": "day2_attacks", "lost": "day2_benign"})
    return sums.select(
        "position", "source_ip", *kinds, F.try_divide("stopped", F.lit(later.attacks).cast("long")).alias("stopped_share"),
        F.try_divide("lost", F.lit(later.benign).cast("long")).alias("lost_share"),
    )
