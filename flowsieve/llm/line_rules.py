"""Quality rules that clean a text line by line before they judge it.

Counts over the whole text reject what is too short or repeats itself. Of the rest, every line is
tested: prose ends in punctuation, isn't a list of links, holds few symbols, isn't all capitals and
isn't a standard notice. Lines that fail are removed, and a document that loses more than half of
its characters is rejected. All of it is DataFrame functions on single rows: no shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words in a window whose repetition counts against a text.
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MIN_KEPT_SHARE = 0.5
SYMBOLS = "#*$%&|<>"
_SPACES = "\t\n\x0b\f\r"
#: Spaces beyond ASCII: no-break, ideographic.
_WIDE_SPACES = "\xa0\u3000"
#: What may end a line of prose, in the scripts of Europe, India, Arabia, Ethiopia, Armenia and East Asia.
LINE_ENDS = ".!?:;…\"'”»)]।॥؟۔።։。！？」』）"
#: Phrases of standard notices, in lower case, looked for in lines of up to so many characters.
NOTICES = (
    "all rights reserved", "privacy policy", "terms of use", "terms of service", "cookies", "javascript", "lorem ipsum",
    "sign in", "log in", "subscribe", "licensed under", "permission is hereby granted", "click here",
)
NOTICE_LENGTH = 200


def _words(text: Column) -> Column:
    """What ASCII white space separates."""
    return F.array_remove(F.split(F.translate(text, _SPACES, " " * len(_SPACES)), " "), "")


def _symbols(text: Column) -> Column:
    return F.length(text) - F.length(F.translate(text, SYMBOLS, ""))


def line_passes(bare: Column) -> Column:
    """Whether a line without spaces at its end is prose; blank lines pass.

    Scripts without capitals equal both their upper and lower case, and so don't count as shouting.
    """
    return (bare == "") | (
        F.substring(bare, -1, 1).isin(*LINE_ENDS)
        & (F.length(bare) - F.length(F.translate(bare, "|", "")) < 3)
        & (_symbols(bare) * 20 <= F.length(bare))
        & ((bare != F.upper(bare)) | (bare == F.lower(bare)) | (F.length(bare) < 20))
        & ((F.length(bare) > NOTICE_LENGTH) | ~reduce(or_, [F.contains(F.lower(bare), F.lit(n)) for n in NOTICES]))
    )


def _repeated_words(counted: DataFrame) -> DataFrame:
    """Add n_repeat_words: words in windows of eight that the text holds twice or more.

    The windows' hashes are compared as a set first; only a text with repeats has them sorted, to
    find equal neighbours and then the words that these windows cover together.
    """
    hashes = F.when(
        F.col("n_words") >= WINDOW,
        F.transform(
            F.slice("word_hashes", F.lit(1), F.size("word_hashes") - WINDOW + 1),
            lambda _, i: F.xxhash64(*[F.get("word_hashes", i + k) for k in range(WINDOW)]),
        ),
    )
    windows = counted.withColumn("word_hashes", F.transform("words", lambda w: F.xxhash64(w))).withColumn("windows", hashes)
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = windows.withColumn("places", F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    equal = ordered.withColumn("places", F.filter(
        "places",
        lambda p, k: (p["h"] == F.get("places", k - 1)["h"]) | F.coalesce(p["h"] == F.get("places", k + 1)["h"], F.lit(False)),
    ))
    starts = equal.withColumn("starts", F.sort_array(F.transform("places", lambda p: p["i"])))
    new_words = F.transform("starts", lambda s, k: F.when(k == 0, WINDOW).otherwise(F.least(F.lit(WINDOW), s - F.get("starts", k - 1))))
    total = F.aggregate(new_words, F.lit(0).cast("long"), lambda a, b: a + b)
    return starts.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long")))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Counts, verdict and cleaned text of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per input
    row: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (fewer than
    20 words, or over 30 percent of them repeated), kept, kept_share (characters in lines that pass)
    and text, the lines that pass. A null text counts as empty, and an empty text is rejected.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), _words(text).alias("words"), F.split(text, "\n", -1).alias("lines"))
    with_words = F.filter("lines", lambda x: F.trim(F.translate(x, _SPACES, " " * len(_SPACES))) != "")
    counted = rows.select(
        "doc_id", "text", "words", "lines", with_words.alias("full_lines"), F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", " " + _SPACES, "")).cast("long").alias("word_chars"), _symbols(F.col("text")).cast("long").alias("n_symbols"),
    ).withColumn("n_dup_lines", (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long"))
    judged = _repeated_words(counted).withColumn("passed", F.array_join(F.filter(F.transform("lines", lambda line: F.rtrim(line, F.lit(" " + _SPACES + _WIDE_SPACES))), line_passes), "\n"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    share = F.when(F.length("text") > 0, F.length("passed") / F.length("text")).otherwise(0.0)
    return judged.withColumns({"base_failed": failed, "kept_share": share}).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("kept_share") >= MIN_KEPT_SHARE)).alias("kept"), "kept_share", F.col("passed").alias("text"),
    )
