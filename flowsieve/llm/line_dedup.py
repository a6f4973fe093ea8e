"""Removing runs of lines that occurred before, found by winnowing line hashes.

A run is a set number of lines, or fewer that hold many words, so that long paragraphs count by
themselves. Of every run the smallest line hash is selected as a fingerprint, which it shares with its
copies. Runs whose fingerprint occurs in one place only are dropped at once. The others are joined
with the first place that holds the same lines. Longer repeats are covered by runs that overlap.

All of it is DataFrame functions. Copies of a run meet in a minimum that is taken before the
shuffle, so a run that half of the documents hold costs no more than another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.storage import checkpointed


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n", -1), lambda line: F.trim(line) != "")


def _without(lines: Column, gone: Column) -> Column:
    """``lines`` without those at the sorted places ``gone``, as slices between them."""
    begins = F.concat(F.array(F.lit(0)), F.transform(gone, lambda i: i + 1))
    ends = F.concat(gone, F.array(F.size(lines)))
    return F.flatten(F.zip_with(begins, ends, lambda a, b: F.slice(lines, a + 1, b - a)))


def _runs(length: int, min_lines: int, min_words: int) -> Column:
    """``start`` and ``run`` of all runs of ``length`` lines that count as a repeat, from ``lines`` and ``words``.

    Runs whose first and last ``length - 1`` lines count by themselves are left out: those cover them.
    """
    def enough(start: Column, n: int) -> Column:
        return sum((F.get("words", start + k) for k in range(n)), F.lit(0)) >= min_words

    def run(_: Column, i: Column) -> Column:
        counts = i + length <= F.size("lines") if length == min_lines else enough(i, length)
        if length > 1:
            counts = counts & ~(enough(i, length - 1) & enough(i + 1, length - 1))
        return F.when(counts, F.struct(i.alias("start"), F.slice("lines", i + 1, length).alias("run")))

    return F.filter(F.transform("lines", run), lambda r: r.isNotNull())


def repeated_lines(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """doc_id, text_hash and the sorted places ``gone`` of all lines in runs that occur earlier."""
    lines = F.transform(_lines(F.col("text")), lambda line: F.trim(line))
    runs = (
        docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), lines.alias("texts"))
        .select(
            "doc_id", "text_hash", F.transform("texts", lambda line: F.xxhash64(line)).alias("lines"),
            F.transform("texts", lambda line: F.size(F.split(line, r"\s+"))).alias("words"),
        )
        .select("doc_id", "text_hash", F.inline(F.concat(*[_runs(n, min_lines, min_words) for n in range(1, min_lines + 1)])))
        .withColumn("fingerprint", F.array_min("run"))
        .withColumn("place", F.col("start") + F.array_position("run", F.col("fingerprint")))
    )
    selected = runs.select("fingerprint", F.struct("doc_id", "place").alias("at"))
    shared = (
        selected.groupBy("fingerprint").agg(F.min("at").alias("low"), F.max("at").alias("high"))
        .where("low < high").select("fingerprint")
    )
    candidates = checkpointed(runs.join(shared, "fingerprint", "left_semi").select("doc_id", "text_hash", "start", "run"))
    first = candidates.groupBy("run").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    held = F.sequence("start", F.col("start") + F.size("run") - 1)
    return (
        candidates.join(first, "run").where(F.col("first") < F.struct("doc_id", "start"))
        .groupBy("doc_id", "text_hash").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set(held)))).alias("gone"))
    )


def _cleaned(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Every row of ``docs`` as ``row``, so that its names can't clash, with its new ``text`` and the number of lines ``removed``."""
    repeats = checkpointed(repeated_lines(docs, min_lines, min_words))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"), "text")
    matched = rows.join(repeats, ["doc_id", "text_hash"], "left").withColumn("lines", F.when(F.col("gone").isNotNull(), _lines(F.col("text"))))
    rest = F.array_join(_without(F.col("lines"), F.col("gone")), "\n")
    return matched.select(
        "row", F.when(F.col("gone").isNull(), F.col("text")).otherwise(rest).alias("text"), F.coalesce(F.size("gone"), F.lit(0)).alias("removed")
    )


def _columns(names: list[str]) -> list[Column]:
    return [F.col("text") if name == "text" else F.col("row").getField(name).alias(name) for name in names]


def remove_repeated_lines(docs: DataFrame, min_lines: int = 3, min_words: int = 50) -> DataFrame:
    """``docs`` with every run of lines removed that isn't the first of its kind and is long enough.

    Long enough are ``min_lines`` lines, or fewer that hold ``min_words`` words between white space.
    The first is that in the smallest doc_id, and there the first in the text. Lines are compared
    without the spaces around them; blank lines are skipped, and go from texts that lose lines.
    All columns are kept, whatever their names, and ``lines_removed`` is added; it replaces a column of that
    name. Texts that are null or repeat nothing stay as they are, and so do rows without a doc_id. Repeated
    rows of one doc_id are not earlier than each other. A text that loses all its lines is empty.
    """
    kept = [name for name in docs.columns if name != "lines_removed"]
    return _cleaned(docs, min_lines, min_words).select(*_columns(kept), F.col("removed").alias("lines_removed"))


def keep_new_lines(docs: DataFrame, min_lines: int = 3, min_words: int = 50) -> DataFrame:
    """``docs`` as ``remove_repeated_lines`` leaves their texts, without those of which nothing is left, in the same columns."""
    return _cleaned(docs, min_lines, min_words).where("removed = 0 or text <> ''").select(*_columns(docs.columns))
