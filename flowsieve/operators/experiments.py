"""Run-log analysis: speedup and efficiency of logged training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def speedup_efficiency(runs: DataFrame, group: str = "experiment", size: str = "fraction", run: str = "run_id") -> DataFrame:
    """Each run's speedup against its group's smallest-size run, and that speedup per core.

    speedup = baseline seconds / run seconds and efficiency = speedup / cores. Rows logged
    twice under one run id count once; ties on size go to the smallest run id. A NULL time
    gives NULL values and the row stays. Both figures compare data sizes on fixed hardware,
    so neither measures parallelism.
    """
    distinct = runs.dropDuplicates([run])
    w = Window.partitionBy(group).orderBy(F.col(size).asc(), F.col(run).asc())
    base = F.first("seconds").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    speedup = F.try_divide(base, F.col("seconds"))
    return distinct.select(
        run, group, size, "cores", "seconds",
        speedup.alias("speedup"),
        F.try_divide(speedup, F.col("cores").cast("double")).alias("efficiency"),
    )
