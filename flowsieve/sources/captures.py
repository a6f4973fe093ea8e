"""Capture folders whose Parquet files were written by different meter builds.

Files of one folder hold the same columns, but stored types and column order differ by
meter build. A single multi-file read fails on such mixed widths, so files are grouped by
their stored schema: each group is one Parquet scan (the plan grows with the number of
schemas, not files), the two unstable counters are cast per group, and the groups are
stacked by column name with Spark's numeric widening.

A capture is one Parquet file or, as Spark writes tables, a folder named like one that holds
its parts. Either way its name is that of the file or folder.
"""

from __future__ import annotations

import hashlib
import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsieve.functions.numeric import wrap_int32
from flowsieve.schema import FLOW_FIELDS, HARMONIZED_TYPES, NUMERIC_PRECEDENCE, resolve, wider_type

SOURCE = "source"
#: Finds a capture's name in the path of its file, or of a part in its folder.
_NAME = r"([^/]+?)(?:\.parquet(?:/[^/]+)?)?$"


@dataclass(frozen=True)
class CaptureFile:
    path: str
    source: str  # the capture's name without '.parquet'
    schema: T.StructType
    length: int = 0
    modified: str = ""


def _source_name(path: str) -> str:
    return re.search(_NAME, path.rstrip("/")).group(1)


def captures_path(folder: str, pattern: str) -> str:
    """What Spark's file sources read to find the captures of ``folder``: matching files, and the parts in matching folders."""
    if not re.search(r"[*?\[{]", pattern):
        pattern = f"{pattern[:-1]}[{pattern[-1]}]"  # a stream accepts a single file only as a pattern
    return f"{folder.rstrip('/')}/{pattern}"


def list_capture_files(spark: SparkSession, folder: str, pattern: str = "*.parquet") -> list[tuple[str, int, str]]:
    """(path, length, modification time) of the files of all captures in ``folder`` matching ``pattern``, sorted.

    The listing is a ``binaryFile`` scan that selects only file metadata, so no file content
    is read; only one row per file reaches the driver.
    """
    try:
        found = spark.read.format("binaryFile").load(captures_path(folder, pattern))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    rows = found.select("path", "length", F.col("modificationTime").cast("string").alias("modified")).collect()
    return sorted((r.path, int(r.length), r.modified) for r in rows)


def list_capture_paths(spark: SparkSession, folder: str, pattern: str = "*.parquet") -> list[str]:
    """Paths of the files of all captures in ``folder`` whose names match ``pattern``, sorted."""
    return [p for p, _, _ in list_capture_files(spark, folder, pattern)]


def capture_files(spark: SparkSession, folder: str, pattern: str = "*.parquet") -> list[CaptureFile]:
    """Every capture file of the folder with its own stored schema, in sorted path order."""
    listed = list_capture_files(spark, folder, pattern)
    if not listed:
        raise FileNotFoundError(f"no capture file matching {pattern!r} in {folder}")
    return with_schemas(spark, listed)


def with_schemas(spark: SparkSession, listed: list[tuple[str, int, str]]) -> list[CaptureFile]:
    """Listed files with the schema each is stored with. Footers are read sixteen at a time."""
    with ThreadPoolExecutor(max_workers=16) as pool:
        schemas = list(pool.map(lambda f: spark.read.parquet(f[0]).schema, listed))
    return [CaptureFile(p, _source_name(p), s, n, m) for (p, n, m), s in zip(listed, schemas)]


def files_signature(files: list[CaptureFile]) -> str:
    """A digest of the files' paths, sizes, modification times and schemas: it changes
    whenever a file is added, removed, rewritten or stored differently.

    Each distinct schema is digested once, and the digest is built incrementally, so its
    cost per file is a short line, however many files there are.
    """
    schema_digests: dict[str, str] = {}
    h = hashlib.sha1()
    for f in files:
        text = f.schema.json()
        if text not in schema_digests:
            schema_digests[text] = hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]
        h.update(f"{f.path}|{f.length}|{f.modified}|{schema_digests[text]}\n".encode("utf-8"))
    return h.hexdigest()


def read_capture(spark: SparkSession, path: str) -> DataFrame:
    """One capture file with its stored names, order and types, unchanged."""
    return spark.read.parquet(path)


def read_capture_groups(
    spark: SparkSession, files: list[CaptureFile], with_source: bool = False
) -> list[DataFrame]:
    """One scan per distinct stored schema, in order of each schema's first file.

    With ``with_source``, a ``source`` column names each row's capture.
    """
    groups: dict[str, list[CaptureFile]] = {}
    for f in files:
        groups.setdefault(f.schema.json(), []).append(f)
    frames = []
    for members in groups.values():
        df = spark.read.schema(members[0].schema).parquet(*[m.path for m in members])
        if with_source:
            df = df.withColumn(SOURCE, F.regexp_extract("_metadata.file_path", _NAME, 1))
        frames.append(df)
    return frames


def _to_bigint(c, dtype: T.DataType):
    """Whole numbers of any numeric type as bigint; a non-finite or out-of-range double is NULL."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        finite = F.when(~(F.isnan(c) | c.isin(float("inf"), float("-inf"))), c)
        return finite.try_cast("bigint")
    return c.cast("bigint")


def harmonize_types(df: DataFrame, targets: dict[str, str] = HARMONIZED_TYPES) -> DataFrame:
    """Cast the counters whose stored types differ between files to fixed types.

    A cast to int keeps the low 32 bits of wider integers (two's complement) instead of
    failing; whole doubles convert exactly. Other columns and the row order are unchanged.
    """
    casts = {}
    for name, target in targets.items():
        stored = resolve(df.schema, name)
        if stored is None:
            continue
        as_long = _to_bigint(F.col(stored), df.schema[stored].dataType)
        casts[stored] = wrap_int32(as_long) if target == "int" else as_long.cast(target)
    return df.withColumns(casts) if casts else df


def to_ingest_types(df: DataFrame, fields=FLOW_FIELDS) -> DataFrame:
    """Harmonise, then give every numeric column the type ingest gives it across meter builds:
    integer counters bigint and rates double, in the canonical column order. Used where one
    capture is stored on its own but must line up with others."""
    h = harmonize_types(df)
    out = []
    for name, kind in fields:
        stored = resolve(h.schema, name)
        if stored is None:
            raise ValueError(f"capture lacks column {name}")
        c = F.col(stored)
        if name in HARMONIZED_TYPES:
            out.append(c.alias(name))
        elif kind == "int":
            out.append(c.cast("bigint").alias(name))
        elif kind == "float":
            out.append(c.cast("double").alias(name))
        else:
            out.append(c.alias(name))
    return h.select(*out)


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL matched by column name (case-insensitive), widening numeric types.

    A column missing from any input is an error, never filled with NULLs.
    """
    if not frames:
        raise ValueError("nothing to union")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=False), frames)


def _type_name(dtype: T.DataType) -> str:
    return dtype.simpleString()


def _kind_accepts(kind: str, dtype: T.DataType) -> bool:
    if kind in ("int", "float"):
        return isinstance(dtype, T.NumericType)
    if kind == "string":
        return isinstance(dtype, T.StringType)
    if kind == "time":
        return isinstance(dtype, (T.TimestampNTZType, T.TimestampType))
    return False


def schema_report(
    files: list[CaptureFile],
    expected: tuple[tuple[str, str], ...] = FLOW_FIELDS,
    targets_from: list[CaptureFile] | None = None,
) -> list[tuple[str, str, str | None, str | None, str]]:
    """(source, column, stored_type, target_type, status) for every file and column.

    status is 'ok', 'cast' (numeric, stored type differs from the ingest type), 'missing',
    'unexpected', or 'incompatible' (wrong kind of type). Target types come from
    ``targets_from`` (default: ``files``).
    """
    expected_kind = {name.lower(): kind for name, kind in expected}
    # Target type: fixed for the harmonised counters, else the widest stored type across files.
    targets: dict[str, str] = {}
    pool = targets_from if targets_from is not None else files
    for name, kind in expected:
        key = name.lower()
        if key in HARMONIZED_TYPES:
            targets[key] = HARMONIZED_TYPES[key]
            continue
        stored = [
            _type_name(f.schema[resolve(f.schema, name)].dataType)
            for f in pool
            if resolve(f.schema, name) is not None
        ]
        if not stored:
            targets[key] = None
        elif kind in ("int", "float") and (numeric := [s for s in stored if s in NUMERIC_PRECEDENCE]):
            targets[key] = reduce(wider_type, numeric)
        else:
            targets[key] = stored[0]
    rows = []
    for f in files:
        seen = set()
        for field in f.schema.fields:
            key = field.name.lower()
            seen.add(key)
            stored = _type_name(field.dataType)
            if key not in expected_kind:
                rows.append((f.source, field.name, stored, None, "unexpected"))
                continue
            target = targets[key]
            if not _kind_accepts(expected_kind[key], field.dataType):
                status = "incompatible"
            elif stored == target:
                status = "ok"
            elif expected_kind[key] in ("int", "float"):
                status = "cast"
            else:
                status = "incompatible"
            rows.append((f.source, field.name, stored, target, status))
        for name, _ in expected:
            if name.lower() not in seen:
                rows.append((f.source, name, None, targets[name.lower()], "missing"))
    return rows


def schema_report_table(spark: SparkSession, files: list[CaptureFile], expected=FLOW_FIELDS) -> DataFrame:
    """``schema_report`` as a DataFrame, built without a row per file and column on the driver.

    A file's statuses depend only on its own schema and the targets across all files, so the
    report is computed once per distinct schema, and Spark joins it to the list of files (one
    row per file). The per-schema table is small: distinct schemas times columns.
    """
    by_schema: dict[str, CaptureFile] = {}
    file_rows = []
    for f in files:
        key = hashlib.sha1(f.schema.json().encode("utf-8")).hexdigest()[:16]
        by_schema.setdefault(key, f)
        file_rows.append((f.source, key))
    # Files with one schema contribute the same types, so one file per schema gives the targets.
    representatives = list(by_schema.values())
    report_rows = [
        (key, column, stored, target, status)
        for key, f in by_schema.items()
        for _, column, stored, target, status in schema_report([f], expected, targets_from=representatives)
    ]
    listing = spark.createDataFrame(file_rows, "source string, _schema string")
    report = spark.createDataFrame(
        report_rows, "_schema string, column string, stored_type string, target_type string, status string"
    )
    # The parts of a capture share its rows.
    return listing.distinct().join(report, "_schema").select("source", "column", "stored_type", "target_type", "status").distinct()


def check_schemas(files: list[CaptureFile], expected=FLOW_FIELDS) -> None:
    """Stop before ingest when a file lacks a column or stores one with the wrong kind of type.

    Each distinct schema is checked once; a problem names the files stored with that schema.
    """
    groups: dict[str, list[CaptureFile]] = {}
    for f in files:
        groups.setdefault(f.schema.json(), []).append(f)
    representatives = [members[0] for members in groups.values()]
    problems = []
    for members in groups.values():
        for _, column, stored, _, status in schema_report([members[0]], expected, targets_from=representatives):
            if status in ("missing", "incompatible"):
                sources = list(dict.fromkeys(m.source for m in members))
                names = ", ".join(sources[:5]) + (" and others" if len(sources) > 5 else "")
                problems.append(f"{column}: {status} (stored {stored}) in {names}")
    if problems:
        raise ValueError("capture schemas cannot be ingested: " + "; ".join(problems))


def ingest_captures(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.parquet",
    with_source: bool = False,
    expected=FLOW_FIELDS,
    files: list[CaptureFile] | None = None,
) -> DataFrame:
    """Every capture file of ``folder``, each read with its own schema, harmonised and stacked.

    Columns are matched by name and output in the first file's order; the other numeric
    columns widen to the wider type across files. Nothing is dropped or fixed. ``files``
    takes a listing already made, so a caller that lists once reads exactly those files.
    """
    files = files if files is not None else capture_files(spark, folder, pattern)
    check_schemas(files, expected)
    frames = [harmonize_types(df) for df in read_capture_groups(spark, files, with_source)]
    first = frames[0].columns
    return union_by_name(frames).select(*first)
