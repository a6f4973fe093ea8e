"""An n-gram language model with interpolated modified Kneser-Ney smoothing.

Words are counted in Spark: each task sums its own counts and sends them, packed, to the shard that
owns the word, and the shard merges them. Frequent words get small numbers, which pack well. Runs of
``order`` words are then counted the same way, sharded by their last word but one. A shard so knows
everything about the shorter runs that end theirs, and about their contexts, and derives both.

Within a shard, a run is found from its end: its key is the place of the run without its first word,
followed by that word. Contexts are kept alike.

The model is a set of compressed files in the shared folder, one for each shard's longest runs. To score
texts, their runs are sent to the shards too, so each file is read once however many texts there are, and
no task, executor or driver ever holds the model. Only a few totals pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from flowsieve.llm.shared_arrays import compressed, decompressed, map_array, save_array, summed
from flowsieve.llm.storage import checkpointed
from flowsieve.workspace import run_dir

#: Hashed in place of a word at the end of each text; no word contains white space.
END = b"\n"
#: The number that stands before a text. Words that training never met have -1.
START = 0
#: Texts are worked on in blocks of about so many bytes.
BLOCK_BYTES = 8_000_000
#: A shard scores packets of about so many tokens together.
SCORED_TOKENS = 500_000


class _Places(dict):
    """Numbers words in the order they first come in."""

    def __missing__(self, word: bytes) -> int:
        self[word] = place = len(self)
        return place


def _blocks(texts: Iterable[bytes | None]) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Block by block: rows, hashes of the different tokens, each token's place among these, and first token of each row.

    A-Z are lower-cased.
    """
    texts = list(texts)
    sizes = np.cumsum([len(t or b"") for t in texts]) // BLOCK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1), len(texts)]
    for low, high in zip(cuts, cuts[1:], strict=False):
        words = [[*(t or b"").lower().split(), END] for t in texts[low:high]]
        lengths, places = np.array([len(w) for w in words], np.int64), _Places()
        tokens = np.fromiter(map(places.__getitem__, chain.from_iterable(words)), np.int64, lengths.sum())
        if len(words):
            yield slice(low, high), np.fromiter(map(xxh64_intdigest, places), np.uint64, len(places)), tokens, np.cumsum(lengths) - lengths


@dataclass
class Vocabulary:
    """Word hashes and their counts, in shards that are consecutive ranges of hashes.

    With n shards, the most frequent word of shard s has the number n + s, the next one 2 * n + s, and so on.
    """

    hashes: list[str]
    places: list[str]
    counts: list[str]
    size: int
    tokens: int

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's number, or -1 for words that training never met."""
        distinct, back = np.unique(hashes, return_inverse=True)
        found, shards = np.full(len(distinct), -1, np.int64), len(self.hashes)
        for shard, low, high in _runs(shard_of(distinct, shards)):
            at = _places(map_array(self.hashes[shard], "u8"), distinct[low:high])
            hit = at >= 0
            found[low:high][hit] = (map_array(self.places[shard], "u4")[at[hit]].astype(np.int64) + 1) * shards + shard
        return found[back]

    def take(self, files: list[str], numbers: np.ndarray) -> np.ndarray:
        """Counts kept for each word in the shards' files, for numbers of known words."""
        out, shards = np.zeros(len(numbers), np.int64), numbers % len(self.hashes)
        order = _by_shard(shards, len(self.hashes))
        for shard, low, high in _runs(shards[order]):
            rows = order[low:high]
            size = len(map_array(self.hashes[shard], "u8"))
            out[rows] = _map_counts(files[shard], size)[numbers[rows] // len(self.hashes) - 1]
        return out


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _by_shard(shards: np.ndarray, count: int) -> np.ndarray:
    """Row numbers by shard, otherwise in order."""
    return np.argsort(shards.astype(np.min_scalar_type(count)), kind="stable")


def _runs(shards: np.ndarray) -> Iterator[tuple[int, int, int]]:
    cuts = np.r_[0, np.flatnonzero(np.diff(shards)) + 1, len(shards)] if len(shards) else [0]
    for low, high in zip(cuts, cuts[1:], strict=False):
        yield int(shards[low]), int(low), int(high)


def _pack(keys: np.ndarray, *columns: np.ndarray) -> bytes:
    """``keys`` (u8) in ascending order, and what belongs to each."""
    return compressed([np.diff(keys, prepend=np.uint64(0)), *columns])


def _unpack(packed: Iterable[bytes | np.ndarray], *dtypes: str) -> list[np.ndarray]:
    parts = [decompressed(p, ["u8", *dtypes]) for p in packed]
    for part in parts:
        part[0] = np.cumsum(part[0], dtype="u8")
    return [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.empty(0, t) for t in ("u8", *dtypes)]


def _unpack_runs(packed: Iterable[bytes | np.ndarray], order: int, dtype: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the last two words of runs, the words before them, and what was packed with each run."""
    pairs, *older, values = _unpack(packed, *["u4"] * (order - 2), dtype)
    return pairs, np.array(older, "u4").reshape(order - 2, len(pairs)), values


def _packed(shards: np.ndarray, count: int, *columns: np.ndarray) -> pd.DataFrame:
    """A row for each shard; the first of ``columns`` ascends."""
    order = _by_shard(shards, count)
    columns = [c[order] for c in columns]
    return pd.DataFrame([(s, _pack(*(c[a:b] for c in columns))) for s, a, b in _runs(shards[order])], columns=["shard", "packed"])


_PACKED = "shard int, packed binary"


def count_words(texts: DataFrame, folder: str, shards: int) -> Vocabulary:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, hashes, tokens, _ in _blocks(batch["text"]):
                order = np.argsort(hashes)
                yield _packed(shard_of(hashes[order], shards), shards, hashes[order], np.bincount(tokens)[order])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        hashes, counts = summed(*_unpack(rows["packed"], "i8"))
        order = np.argsort(-counts, kind="stable")
        places = np.empty(len(order), "u4")
        places[order] = np.arange(len(order))
        files = save_array(folder, hashes), save_array(folder, places), _save_counts(folder, counts[order])
        return pd.DataFrame([(rows["shard"].iloc[0], [*files], len(hashes), counts.sum())])

    packed = texts.mapInPandas(count, _PACKED)
    files = packed.groupBy("shard").applyInPandas(merge, "shard int, files array<string>, size long, tokens long")
    found = {r.shard: r for r in files.collect()}
    empty = None if len(found) == shards else save_array(folder, np.empty(0, "u8"))
    return Vocabulary(
        *([found[s].files[i] if s in found else empty for s in range(shards)] for i in range(3)),
        sum(r.size for r in found.values()), sum(r.tokens for r in found.values()),
    )


def _discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes off a count of 0, 1, 2 and 3 or more.

    The argument holds how many counts are 1, 2, 3 and 4. Where a small corpus lacks one of
    them, half of the count is taken off, at most 1.5.
    """
    n1, n2, n3, n4 = (float(n) for n in counts_of_counts)
    if min(n1, n2, n3, n4) == 0:
        return np.array([0, 0.5, 1.0, 1.5])
    y = n1 / (n1 + 2 * n2)
    taken = [0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.clip(taken, [0, 0.01, 0.01, 0.01], [0, 1, 2, 3])


def _places(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where the sorted array ``known`` holds each key, or -1."""
    at = np.searchsorted(known, keys)
    hit = at < len(known)
    hit[hit] = known[at[hit]] == keys[hit]
    return np.where(hit, at, -1)


def _key(place: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Both in 64 bits. Unknown ones, -1, give keys that no array holds."""
    return place.astype(np.uint64) << np.uint64(32) | word.astype(np.uint64) & np.uint64(0xFFFFFFFF)


def _ranks(first: np.ndarray, older: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For ``first``, and with each row of ``older`` added: distinct keys, a row that has each, and every row's place."""
    keys, rows, places = np.unique(first, return_index=True, return_inverse=True)
    yield keys, rows, places
    for words in older:
        keys, rows, places = np.unique(_key(places, words), return_index=True, return_inverse=True)
        yield keys, rows, places


def _save_counts(folder: str, counts: np.ndarray) -> str:
    """Save ``counts`` with as few bytes each as the largest one needs."""
    return save_array(folder, counts.astype(np.min_scalar_type(counts.max(initial=0))))


def _map_counts(location: str, size: int) -> np.ndarray:
    """The ``size`` numbers that ``_save_counts`` wrote."""
    data = map_array(location, "u1")
    return data.view(f"u{len(data) // size}") if size else data


def _spectrum(counts: np.ndarray) -> list[int]:
    return [int((counts == n).sum()) for n in (1, 2, 3, 4)]


@dataclass
class Runs:
    """What all shards share about the runs of one length."""

    discounts: np.ndarray


class ShardCounts:
    """Counts of a shard's runs of all lengths and of their contexts, derived from its longest runs.

    ``pairs`` are keys of each run's last two words, ``older`` has a row for each word before them, nearest first.
    Rows may repeat; ``distinct`` is a row of each run, in order.
    """

    def __init__(self, pairs: np.ndarray, older: np.ndarray, counts: np.ndarray) -> None:
        ranks = list(_ranks(pairs, older))
        self.distinct = ranks[-1][1]
        self.lengths = []
        context = pairs >> np.uint64(32)
        for i, (runs, at, places) in enumerate(ranks):
            contexts, context = np.unique(_key(context, older[i - 1]) if i else context, return_inverse=True)
            if i == len(older):
                held = np.bincount(places, counts, len(runs)).astype("i8")
            else:
                held = np.bincount((ranks[i + 1][0] >> np.uint64(32)).astype(np.int64), minlength=len(runs))
            own, size = context[at], len(contexts)
            seen = [np.bincount(own, held, size), *(np.bincount(own[np.minimum(held, 3) == n], minlength=size) for n in (1, 2, 3))]
            self.lengths.append((runs, held, contexts, np.stack(seen, 1)))


class ShardScores:
    """What a shard's runs and contexts add to a probability. The last entries are for those never met."""

    def __init__(self, counts: ShardCounts, discounts: list[np.ndarray]) -> None:
        self.lengths = []
        for (runs, held, contexts, seen), taken in zip(counts.lengths, discounts, strict=True):
            kept, total = held - taken[np.minimum(held, 3)], seen[:, 0]
            self.lengths.append((runs, np.r_[kept, 0], contexts, np.r_[total, 1], np.r_[seen[:, 1:] @ taken[1:] / total, 1]))

    def probability(self, pairs: np.ndarray, older: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """Of each run's last word after the others; ``chance`` is that of the word alone."""
        place, context = pairs, pairs >> np.uint64(32)
        for i, (runs, kept, contexts, total, back_off) in enumerate(self.lengths):
            if i:
                place, context = _key(place, older[i - 1]), _key(context, older[i - 1])
            place, context = _places(runs, place), _places(contexts, context)
            chance = kept[place] / total[context] + back_off[context] * chance
        return chance


@dataclass
class NgramModel:
    words: Vocabulary
    order: int
    files: list[str] = field(default_factory=list)
    runs: list[Runs] = field(default_factory=list)
    continuations: list[str] = field(default_factory=list)
    word_discounts: np.ndarray | None = None
    distinct_pairs: int = 0
    unseen_share: float = 1.0

    def history(self, numbers: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The ``order - 1`` words before each token, nearest first; before a text all are ``START``."""
        out = np.full((self.order - 1, len(numbers)), START, np.int64)
        for back, row in enumerate(out, 1):
            row[back:] = numbers[:-back]
            for offset in range(back):
                at = starts + offset
                row[at[at < len(row)]] = START
        return out

    def tokens(self, numbers: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each token's shard, its key with the word before it, and the words before that."""
        before = self.history(numbers, starts)
        return before[0] % len(self.words.hashes), _key(before[0], numbers), before[1:].astype("u4")

    def scores(self, shard: int) -> ShardScores:
        """A shard's part of the model."""
        file = self.files[shard]
        counts = ShardCounts(*_unpack_runs([map_array(file, "u1")] if file else [], self.order, "i8"))
        return ShardScores(counts, [r.discounts for r in self.runs])

    def word_probability(self, numbers: np.ndarray) -> np.ndarray:
        """Kneser-Ney unigrams: how many different words precede a word."""
        known = numbers >= 0
        seen = np.zeros(len(numbers))
        seen[known] = self.words.take(self.continuations, numbers[known])
        kept = seen - self.word_discounts[np.minimum(seen, 3).astype(int)]
        return kept / max(self.distinct_pairs, 1) + self.unseen_share / (self.words.size + 1)

    def shard_probability(self, scores: ShardScores, pairs: np.ndarray, older: np.ndarray) -> np.ndarray:
        """Probability of tokens that all belong to the shard of ``scores``."""
        numbers = (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
        numbers[numbers == 0xFFFFFFFF] = -1
        return scores.probability(pairs, older, self.word_probability(numbers))

    def log10_probability(self, numbers: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """log10 of each token's probability after the ``order - 1`` tokens before it.

        For a few texts: it reads all shards that they need. ``score`` is for tables.
        """
        shards, pairs, older = self.tokens(numbers, starts)
        chances = np.zeros(len(numbers))
        for shard in np.unique(shards):
            rows = np.flatnonzero(shards == shard)
            chances[rows] = self.shard_probability(self.scores(shard), pairs[rows], older[:, rows])
        return np.log10(chances)


def fit(training: DataFrame, shards: int | None = None, order: int = 2) -> NgramModel:
    """Count the ``text`` column (binary) of ``training`` and return the model.

    ``shards`` is the number of parts the model is cut into, by default the session's number
    of shuffle partitions: a part must fit into a task. ``order`` is the length of the longest runs
    of words, two or more: a word's probability depends on the ``order - 1`` before it.
    Vocabularies hold nearly 2**32 words.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    spark = training.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = run_dir(spark, "language_model")
    words = count_words(training, folder, shards)
    model = NgramModel(words, order)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, hashes, tokens, starts in _blocks(batch["text"]):
                owners, pairs, older = model.tokens(words.numbers(hashes)[tokens], starts)
                *_, (_, rows, places) = _ranks(pairs, older)
                yield _packed(owners[rows], shards, pairs[rows], *older[:, rows], np.bincount(places))

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        """Save a shard's longest runs; send on how many different words precede each word."""
        pairs, older, counts = _unpack_runs(rows["packed"], order, "i8")
        known = ShardCounts(pairs, older, counts)
        at, held = known.distinct, known.lengths[-1][1]
        file = save_array(folder, np.frombuffer(_pack(pairs[at], *older[:, at], held), "u1"))
        spectrum = [n for _, counts, _, _ in known.lengths for n in _spectrum(counts)]
        distinct = known.lengths[0][0]
        followers, preceding = np.unique(distinct & np.uint64(0xFFFFFFFF), return_counts=True)
        sent = _packed((followers % np.uint64(shards)).astype(np.int64), shards, followers, preceding.astype("i8"))
        own = pd.DataFrame({"shard": [rows["shard"].iloc[0]], "packed": [None], "file": [file], "spectrum": [[*spectrum, len(distinct)]]})
        return pd.concat([own, sent.assign(file=None, spectrum=None)], ignore_index=True)

    def merge_followers(rows: pd.DataFrame) -> pd.DataFrame:
        shard = int(rows["shard"].iloc[0])
        numbers, preceding = summed(*_unpack(rows["packed"], "i8"))
        dense = np.zeros(len(map_array(words.hashes[shard], "u8")), "i8")
        dense[numbers.astype(np.int64) // shards - 1] = preceding
        return pd.DataFrame([(shard, _save_counts(folder, dense), [*_spectrum(dense), int((dense > 2).sum())])])

    counted = checkpointed(
        training.mapInPandas(count, _PACKED).groupBy("shard").applyInPandas(merge, _PACKED + ", file string, spectrum array<long>")
    )
    own = {r.shard: r for r in counted.where("file is not null").select("shard", "file", "spectrum").collect()}
    followers = counted.where("file is null").select("shard", "packed")
    ends = {r.shard: r for r in followers.groupBy("shard").applyInPandas(
        merge_followers, "shard int, file string, spectrum array<long>").collect()}

    spectrum = np.sum([r.spectrum for r in own.values()] or [[0] * (4 * order - 3)], axis=0)
    model.files = [own[s].file if s in own else None for s in range(shards)]
    model.runs = [Runs(_discounts(spectrum[i : i + 4])) for i in range(0, 4 * (order - 1), 4)]
    model.continuations = [ends[s].file if s in ends else None for s in range(shards)]
    word_spectrum = np.sum([r.spectrum for r in ends.values()] or [[0] * 5], axis=0)
    model.distinct_pairs, model.word_discounts = int(spectrum[-1]), _discounts(word_spectrum[:4])
    if model.distinct_pairs:
        taken = word_spectrum[[0, 1, 4]] @ model.word_discounts[1:]
        model.unseen_share = float(taken / model.distinct_pairs)
    return model


def score(docs: DataFrame, model: NgramModel) -> DataFrame:
    """The columns of ``docs`` but its ``text`` (binary), with n_tokens, n_known, base_score and score.

    ``base_score`` is the log10 probability under unigrams with 0.1 added to every count,
    ``score`` that under the n-gram model. Perplexity is 10 ** (-score / n_tokens). A null text
    counts as empty: it has one token, its end.

    Each block of texts sends its tokens to the shards that know them. These send back one sum for each text.
    """
    shards = len(model.files)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("doc"), "text")
    totals = {"n_tokens": T.LongType(), "n_known": T.LongType(), "base_score": T.DoubleType()}
    sent = T.StructType([T.StructField("doc", rows.schema["doc"].dataType), *(T.StructField(k, v) for k, v in totals.items())])
    sent = sent.add("block", "long").add("shard", "integer").add("place", "integer").add("packed", "binary")
    result = T.StructType([*sent.fields[:4], T.StructField("score", T.DoubleType())])

    def table(like: pa.DataType, size: int, **columns: object) -> pa.RecordBatch:
        """``size`` rows; columns that aren't given are null."""
        kinds = {"doc": like, "n_tokens": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64(),
                 "block": pa.int64(), "shard": pa.int32(), "place": pa.int32(), "packed": pa.binary()}
        return pa.RecordBatch.from_arrays(
            [c if isinstance(c := columns.get(k), pa.Array) else pa.array(c, t) if c is not None else pa.nulls(size, t) for k, t in kinds.items()], [*kinds]
        )

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 33
        for batch in batches:
            like = batch["doc"].type
            for part, hashes, tokens, starts in _blocks(batch["text"].to_pylist()):
                distinct = model.words.numbers(hashes)
                counts = np.zeros(len(distinct))
                counts[distinct >= 0] = model.words.take(model.words.counts, distinct[distinct >= 0])
                base = np.log10((counts + 0.1) / (model.words.tokens + 0.1 * (model.words.size + 1)))[tokens]
                numbers = distinct[tokens]
                size, lengths = len(starts), np.diff(starts, append=len(numbers))
                yield table(
                    like, size, doc=batch["doc"].slice(part.start, size), n_tokens=lengths, n_known=np.add.reduceat((numbers >= 0).astype("i8"), starts),
                    base_score=np.add.reduceat(base, starts), block=np.full(size, block), shard=np.full(size, block % shards), place=np.arange(size),
                )
                owners, pairs, older = model.tokens(numbers, starts)
                order = np.argsort(pairs)
                texts = np.repeat(np.arange(size, dtype="u4"), lengths)
                packets = _packed(owners[order], shards, pairs[order], *older[:, order], texts[order])
                yield table(like, len(packets), block=np.full(len(packets), block), shard=packets["shard"], packed=packets["packed"])
                block += 1

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Put in place of each packet of tokens the log10 probability that they add to each text."""
        current, scores, like, waiting, size = None, None, None, [], 0

        def answered() -> pa.RecordBatch:
            blocks, parts = zip(*waiting, strict=True)
            pairs, older, _ = (np.concatenate(c, axis=-1) for c in zip(*parts, strict=True))
            logs = np.log10(model.shard_probability(scores, pairs, older))
            ends = np.cumsum([len(texts) for *_, texts in parts])
            sums = [np.bincount(texts, logs[end - len(texts) : end]).tobytes() for (*_, texts), end in zip(parts, ends, strict=True)]
            return table(like, len(sums), block=blocks, shard=[current] * len(sums), packed=sums)

        for batch in batches:
            like, heads = batch["doc"].type, batch["packed"].is_null()
            yield batch.filter(heads)
            packets = batch.filter(pc.invert(heads))
            for block, shard, packed in zip(*(packets[c] for c in ("block", "shard", "packed")), strict=True):
                if waiting and (shard.as_py() != current or size >= SCORED_TOKENS):
                    yield answered()
                    waiting, size = [], 0
                if shard.as_py() != current:
                    scores = None  # makes room for the next
                    current, scores = shard.as_py(), model.scores(shard.as_py())
                waiting.append((block.as_py(), _unpack_runs([packed.as_py()], model.order, "u4")))
                size += len(waiting[-1][1][0])
        if waiting:
            yield answered()

    def gather(block: pa.Table) -> pa.Table:
        heads = block.filter(block["packed"].is_null()).sort_by("place")
        total = np.zeros(len(heads))
        for packed in block.filter(block["packed"].is_valid()).sort_by("shard")["packed"].to_pylist():
            sums = np.frombuffer(packed)
            total[: len(sums)] += sums
        return heads.select(["doc", *totals]).append_column("score", pa.array(total))

    answers = rows.mapInArrow(send, sent).repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(answer, sent)
    return answers.groupBy("block").applyInArrow(gather, result).select("doc.*", *totals, "score")


def score_corpus(docs: DataFrame, held_out_tenth: int = 0, order: int = 3) -> DataFrame:
    """Fit a model of runs of ``order`` words on nine tenths of ``docs`` and score every document.

    A document is held out when crc32 of its doc_id, as text, leaves ``held_out_tenth`` after
    division by ten; a null doc_id counts as empty text. Other columns than ``doc_id`` and
    ``text`` are ignored. Returns one row per input row: doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score and score.
    """
    tenth = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10
    rows = docs.select("doc_id", (tenth == held_out_tenth).alias("held_out"), F.col("text").cast("binary").alias("text"))
    model = fit(rows.where("not held_out").select("text"), order=order)
    return score(rows, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.words.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
