"""Writing tables, CSV exports and fitted models.

Writes default to failing when the target exists; a job passes ``overwrite=True`` only for
a folder it created itself in the same run.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession


def _mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "errorifexists"


def write_table(df: DataFrame, path: str, overwrite: bool = False, partition_by=None) -> DataFrame:
    """Write ``df`` as a Parquet table and return the table read back (lineage is cut here).

    The known schema is used for reading, so that a table without rows can be read too.
    """
    writer = df.write.mode(_mode(overwrite))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write ``df`` as a CSV folder with a header line. Vector columns must be rendered first."""
    df.write.mode(_mode(overwrite)).option("header", True).csv(path)


def read_csv_text(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """A CSV folder with a header, read back as text or with the given DDL schema."""
    reader = spark.read.option("header", True)
    if schema:
        reader = reader.schema(schema)
    return reader.csv(path)


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> None:
    """Persist a fitted pipeline; its assembler stage stores the ordered feature list."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
