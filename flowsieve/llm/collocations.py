"""Phrases whose words keep company more than chance would have it, mined by Toivonen's method.

All words are counted first, and the frequent ones numbered. A sample of the texts then proposes frequent phrases.
One pass over all texts counts these exactly, and with them their negative border: phrases that weren't proposed although
all their parts were. A frequent phrase on the border shows that the sample missed some. Only then another pass
counts all phrases that build on one that was missed, whatever their length, and so closes the set.

A phrase's key is the number of the phrase without its last word, followed by the number of that word. Proposed phrases
are numbered by their place among the sorted keys in the shared folder. So a key stands for one phrase only, counts by
key are exact, and the text of a phrase is put together from its key once, when its count is known.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.llm.shared_arrays import contained, located, map_array, save_array, save_sorted
from flowsieve.llm.storage import stored
from flowsieve.workspace import run_dir

#: Texts are worked on in blocks of about so many bytes.
BLOCK_BYTES = 4_000_000
#: Counts that a task gathers before it sums them up.
GATHERED_ROWS = 1_000_000
#: Bits of a key that number its last word; the other 35 number what comes before.
WORD_BITS = 28
#: Language of texts that name none.
UNDETERMINED = "und"
#: These end a piece of text; no phrase goes on past them.
PIECE_ENDS = b".,;:!?\n\v\f\r"
#: Stands for an end of a piece. No UTF-8 text contains this byte.
_CUT = b"\xff"
_CUTS = bytes.maketrans(PIECE_ENDS, _CUT * len(PIECE_ENDS))

_Files = list[tuple[int, int, str, int]]
_Work = Callable[[str, list[bytes]], Iterator[pa.RecordBatch]]
_PHRASES = "lang string, phrase string, words int, n long"


def _split(texts: list[bytes]) -> pa.DictionaryArray:
    """All words of ``texts`` in a row, with ``_CUT`` at ends of pieces."""
    return pa.array(b" \xff ".join(texts).lower().translate(_CUTS).replace(_CUT, b" \xff ").split(), pa.binary()).dictionary_encode()


def _summed(counts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum counts of the same phrase within a task, so that fewer rows leave it."""
    gathered, size = [], 0

    def total() -> pa.Table:
        table = pa.Table.from_batches(gathered)
        keys = [c for c in table.column_names if c != "n"]
        return table.group_by(keys).aggregate([("n", "sum")]).rename_columns([*keys, "n"]).combine_chunks()

    for batch in counts:
        gathered.append(batch)
        size += len(batch)
        if size >= GATHERED_ROWS:
            yield from total().to_batches()
            gathered, size = [], 0
    if gathered:
        yield from total().to_batches()


def _by_blocks(texts: DataFrame, work: _Work, schema: str, gather: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter) -> DataFrame:
    """Apply ``work`` to blocks of texts of one language, and ``gather`` to what a task made of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                waiting[lang].append(text)
                size += len(text)
                if size >= BLOCK_BYTES:
                    for block in waiting.items():
                        yield from work(*block)
                    waiting, size = defaultdict(list), 0
        for block in waiting.items():
            yield from work(*block)

    return texts.mapInArrow(lambda batches: gather(run(batches)), schema)


def _rows(lang: str | pa.Array, phrases: pa.Array, words: int, n: np.ndarray) -> pa.RecordBatch:
    langs = pa.repeat(lang, len(n)) if isinstance(lang, str) else lang
    columns = [langs, phrases.cast(pa.string(), safe=False), pa.repeat(pa.scalar(words, pa.int32()), len(n)), pa.array(n)]
    return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "words", "n"])


def _frequent_texts(counts: DataFrame, min_count: int) -> DataFrame:
    """Sum counts by text and keep those of ``min_count`` or more, and those without phrase."""
    total = counts.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return stored(total.where((F.col("n") >= min_count) | F.col("phrase").isNull()), "phrases")


def _frequent_words(texts: DataFrame, min_count: int) -> DataFrame:
    """Words that occur ``min_count`` times, and for each language a row without phrase that has the number of all its words."""

    def count(lang: str, block: list[bytes]) -> Iterator[pa.RecordBatch]:
        words = _split(block)
        n = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
        real = pc.not_equal(words.dictionary, _CUT)
        n = n[real.to_numpy(zero_copy_only=False)]
        yield _rows(lang, pa.nulls(1, pa.binary()), 0, np.array([n.sum()], "i8"))
        yield _rows(lang, words.dictionary.filter(real), 1, n)

    return _frequent_texts(_by_blocks(texts, count, _PHRASES), min_count)


def _save_words(words: DataFrame, folder: str) -> tuple[str, ...]:
    """Save words and their languages as files that tasks memory-map. A word's number is its place in them."""

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if parts := [b for b in batches if len(b)]:
            out = pa.BufferOutputStream()
            with pa.ipc.new_stream(out, parts[0].schema) as stream:
                stream.write_table(pa.Table.from_batches(parts))
            file = save_array(folder, np.frombuffer(out.getvalue(), "u1"))
            yield pa.RecordBatch.from_pydict({"file": [file], "size": [sum(map(len, parts))]})

    real = words.where("phrase is not null").select("lang", F.col("phrase").cast("binary").alias("word"))
    saved = real.mapInArrow(save, "file string, size long").collect()
    if sum(r["size"] for r in saved) >= 1 << WORD_BITS:
        raise ValueError(f"more than {1 << WORD_BITS:,} words are frequent; raise min_count")
    return tuple(r["file"] for r in saved)


@lru_cache(maxsize=4)
def _vocabulary(files: tuple[str, ...]) -> pa.Table:
    """The words of ``_save_words`` by number."""
    tables = [pa.ipc.open_stream(pa.py_buffer(map_array(f, "u1"))).read_all() for f in files]
    empty = pa.table({"lang": pa.array([], pa.string()), "word": pa.array([], pa.binary())})
    return pa.concat_tables([t.cast(empty.schema) for t in tables] or [empty]).combine_chunks()


@lru_cache(maxsize=64)
def _words_of(files: tuple[str, ...], lang: str) -> tuple[pa.ChunkedArray, np.ndarray]:
    """A language's words, and their numbers followed by -1."""
    words = _vocabulary(files)
    chosen = pc.equal(words["lang"], lang)
    return words["word"].filter(chosen), np.append(np.flatnonzero(chosen.to_numpy()), -1)


def _followed(
    lang: str, words: pa.DictionaryArray, vocabulary: tuple[str, ...], proposed: _Files, most_words: int, missed: _Files
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length from two words on: the places of phrases whose parts may both be frequent, and which of these build on
    one that was ``missed``; and the distinct keys of the phrases, with their counts."""
    known, numbers = _words_of(vocabulary, lang)
    ids = numbers[pc.index_in(words.dictionary, known).fill_null(-1).to_numpy()][words.indices.to_numpy()]
    places = np.flatnonzero(ids >= 0)
    before, late = ids[places], np.zeros(len(places), bool)
    for length in range(2, most_words + 1):
        at = np.flatnonzero(np.diff(places) == 1)
        places, late = places[at], late[at] | late[at + 1]
        keys, back, n = np.unique((before[at] << WORD_BITS) | ids[places + length - 1], return_inverse=True, return_counts=True)
        yield length, places, late, keys, n
        if length < most_words:
            before = located(keys, proposed)
            before = np.where(before < 0, -1, before + len(_vocabulary(vocabulary)))[back]
            late = late | (located(keys, missed) >= 0)[back]
            held = (before >= 0) | late
            places, before, late = places[held], before[held], late[held]


def _frequent_keys(texts: DataFrame, min_count: int, lengths: range, vocabulary: tuple[str, ...], proposed: _Files) -> DataFrame:
    """Keys and counts of phrases of some ``lengths`` whose parts were ``proposed`` and that occur ``min_count`` times."""

    def count(lang: str, block: list[bytes]) -> Iterator[pa.RecordBatch]:
        for length, _, _, keys, n in _followed(lang, _split(block), vocabulary, proposed, lengths.stop - 1, []):
            if length in lengths:
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["key", "n"])

    counts = _by_blocks(texts, count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return stored(counts.where(F.col("n") >= min_count), "phrases")


def _number(texts: DataFrame, min_count: int, most_words: int, vocabulary: tuple[str, ...], folder: str) -> tuple[_Files, list[DataFrame]]:
    """Find phrases that occur ``min_count`` times length by length, each numbered before longer ones build on it."""
    files, found = [], []
    for length in range(2, most_words + 1):
        found.append(_frequent_keys(texts, min_count, range(length, length + 1), vocabulary, files))
        files = files + save_sorted(found[-1].select("key"), folder)
    return files, found


def _spelled(counts: DataFrame, vocabulary: tuple[str, ...], proposed: _Files) -> DataFrame:
    """Put the text of phrases together from their keys; ``known`` tells whether they were ``proposed``."""
    first = np.cumsum([0, *(size for *_, size in proposed)])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _vocabulary(vocabulary)
        for batch in batches:
            keys, n = batch["key"].to_numpy(), batch["n"].to_numpy()
            rest, parts = keys, []
            while len(keys):
                parts.insert(0, rest & ((1 << WORD_BITS) - 1))
                before = rest >> WORD_BITS
                whole = before < len(words)
                spelled = [words["word"].take(pa.array(p[whole])).combine_chunks() for p in (before, *parts)]
                rows = _rows(words["lang"].take(pa.array(before[whole])).combine_chunks(), pc.binary_join_element_wise(*spelled, b" "), len(spelled), n[whole])
                yield rows.append_column("key", pa.array(keys[whole])).append_column("known", pa.array(contained(keys[whole], proposed)))
                keys, n, parts, numbers = keys[~whole], n[~whole], [p[~whole] for p in parts], before[~whole] - len(words)
                rest, file = np.empty(len(keys), "i8"), np.searchsorted(first, numbers, "right") - 1
                for f in np.unique(file):
                    rest[file == f] = map_array(proposed[f][2], "i8")[numbers[file == f] - first[f]]

    return counts.mapInArrow(spell, _PHRASES + ", key long, known boolean")


def propose(texts: DataFrame, min_count: int, most_words: int) -> DataFrame:
    """All phrases (lang, phrase) of up to ``most_words`` words that occur ``min_count`` times in a sample."""
    folder = run_dir(texts.sparkSession, "phrases")
    words = _frequent_words(texts, min_count)
    vocabulary = _save_words(words, folder)
    files, found = _number(texts, min_count, most_words, vocabulary, folder)
    phrases = words.where("phrase is not null").select("lang", "phrase")
    for longer in found:
        phrases = phrases.unionByName(_spelled(longer, vocabulary, files).select("lang", "phrase"))
    return phrases


def frequent_phrases(texts: DataFrame, min_count: int, most_words: int, proposals: DataFrame) -> DataFrame:
    """Exact counts of all phrases that occur at least ``min_count`` times: lang, phrase, words, n.

    ``texts`` has lang and text (binary), neither null. ``proposals`` holds the ``lang`` and ``phrase`` of phrases thought frequent.
    Bad ones cost time but change no count. For each language a row without phrase has the number of its words.
    """
    folder = run_dir(texts.sparkSession, "phrases")
    words = _frequent_words(texts, min_count)
    vocabulary = _save_words(words, folder)
    likely = stored(proposals.select("lang", F.col("phrase").cast("binary").alias("text")), "phrases")
    proposed, _ = _number(likely, 1, most_words - 1, vocabulary, folder)
    counted = stored(_spelled(_frequent_keys(texts, min_count, range(2, most_words + 1), vocabulary, proposed), vocabulary, proposed), "phrases")
    found = words.unionByName(counted.select(words.columns))

    missed = save_sorted(counted.where(~F.col("known") & (F.col("words") < most_words)).select("key"), folder)
    if not missed:
        return found

    def count_late(lang: str, block: list[bytes]) -> Iterator[pa.RecordBatch]:
        split = _split(block)
        for length, places, late, _, _ in _followed(lang, split, vocabulary, proposed, most_words, missed):
            starts = places[late]
            parts = (split.dictionary.take(split.indices.take(pa.array(starts + k))) for k in range(length))
            yield _rows(lang, pc.binary_join_element_wise(*parts, b" "), length, np.ones(len(starts), "i8"))

    return found.unionByName(_frequent_texts(_by_blocks(texts, count_late, _PHRASES, _summed), min_count))


def _part(first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("parts", first, length), " ")


def mine(
    docs: DataFrame, *, min_count: int = 100, most_words: int = 5, top: int = 2000, covered_percent: int = 100,
    sample: float = 0.125, caution: float = 0.25, seed: int = 42,
) -> DataFrame:
    """The ``top`` collocations of each language, of two to ``most_words`` words that occur ``min_count`` times or more.

    A phrase is as strong as its weakest cut in two: ``1000 * a * n / (l * r)``, rounded down, where a, l and r count the
    phrase and its parts, and n all words. One is left out if a longer one that contains it occurs in ``covered_percent`` of
    its places. Phrases are found in lower case (A-Z only) and within pieces of text, which end at ``PIECE_ENDS``.

    ``sample`` is the share of texts that proposes phrases, and ``caution`` the share of the expected count that suffices there.
    Both change only the work to do, never the result. Texts without ``lang`` count as ``und``, null texts as empty, and repeated rows as often
    as they occur; other columns are ignored. Returns lang, rank, phrase, a, l, r, n and score.
    """
    texts = docs.select(
        F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")
    )
    part = stored(texts.sample(fraction=sample, seed=seed), "phrases")
    proposals = propose(part, max(int(min_count * sample * caution), 1), most_words - 1)
    counts = frequent_phrases(texts, min_count, most_words, proposals)

    totals = counts.where("phrase is null").select("lang", F.col("n").cast("decimal(20)").alias("n"))
    known = counts.where("phrase is not null").select("lang", "phrase", "words", F.col("n").alias("a"))
    phrases = known.where("words > 1").withColumn("parts", F.split("phrase", " "))

    # A phrase's count is at least that of any longer one around it, so looking one word further is enough.
    longer = phrases.where("words > 2").select(
        "lang", F.explode(F.array(_part(1, F.col("words") - 1), _part(2, F.col("words") - 1))).alias("phrase"), F.col("a").alias("around")
    ).groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    alone = phrases.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around"), F.lit(-1)) < covered_percent * F.col("a"))

    cuts = alone.select("lang", "phrase", "a", "words", "parts", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    left, right = (known.select("lang", F.col("phrase").alias(f"{side}_part"), F.col("a").alias(side)) for side in "lr")
    scored = (
        cuts.select("lang", "phrase", "a", "k", _part(1, F.col("k")).alias("l_part"), _part(F.col("k") + 1, F.col("words") - F.col("k")).alias("r_part"))
        .join(left, ["lang", "l_part"]).join(right, ["lang", "r_part"]).join(F.broadcast(totals), "lang")
        .withColumn("score", F.expr("cast(1000 * cast(a as decimal(18)) as decimal(21)) * n div (cast(l as decimal(19)) * cast(r as decimal(19)))"))
    )
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r", "n")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        weakest.select("lang", "phrase", "a", "cut.l", "cut.r", F.col("cut.n").cast("long").alias("n"), "cut.score")
        .withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
