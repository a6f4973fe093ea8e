"""Running sums over an order that is too long for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.sources.sinks import write_table
from flowsieve.workspace import run_dir


def running_sums(rows: DataFrame, order: list, sums: dict[str, str], by: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with the sum of some columns up to and including each row, separately for each value of ``by``.

    ``sums`` maps a new column to the column it adds up. ``order`` must tell all rows with equal ``by`` apart. The rows are
    cut into ranges of about equal size along ``by`` and ``order``. Sums run within a range and are then raised by the totals
    of the ranges before it, a table of one row for each range. ``by`` must not be null.
    """
    ranged = rows.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id())
    # Stored, because a row must keep its range whoever reads it.
    ranged = write_table(ranged, run_dir(rows.sparkSession, "running_sums") + "/rows")
    keys = [*by, "_range"]
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*keys).agg(*[F.sum(c).alias(f"_total_{new}") for new, c in sums.items()])
    before = totals.select(*keys, *[F.coalesce(F.sum(f"_total_{new}").over(earlier), F.lit(0)).alias(f"_before_{new}") for new in sums])
    so_far = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = ranged.select("*", *[F.sum(c).over(so_far).alias(f"_within_{new}") for new, c in sums.items()])
    return within.join(before, keys).select(*rows.columns, *[(F.col(f"_before_{new}") + F.col(f"_within_{new}")).alias(new) for new in sums])
