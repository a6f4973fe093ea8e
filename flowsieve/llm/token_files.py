"""Token ids in files that give any token without decoding those before it.

Ids are stored as directly addressable codes. An id is cut into chunks of eight bits. Level 0 holds
the lowest chunk of every id, and a bitmap that tells which ids go on; level 1 holds the next chunk of
just these, and so on. A token's place on the next level is the number of set bits before it, which a
directory of running totals answers from one 512-bit block of the bitmap. Frequent, small ids so take
one byte and rare ones more, and yet the i-th token is found in a few steps.

A store is a folder of such files, in order of doc_id, and an index with one row for each file. A file
names its own documents, so it can be read without the index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsieve.llm.shared_arrays import map_array, save_array
from flowsieve.llm.tokens import WordTokenizer
from flowsieve.sources.sinks import write_table

#: A file is closed once it holds so many tokens; a longer document still stays in one file.
FILE_TOKENS = 1 << 24
#: Documents are decoded in blocks of about so many tokens.
BLOCK_TOKENS = 1 << 20
_CHUNK, _BLOCK_WORDS = 8, 8
_FILES = "part int, place int, file string, documents long, tokens long"


def _words(data: np.ndarray) -> np.ndarray:
    """``data`` as 64-bit words, with zeros after its end."""
    data = np.ascontiguousarray(data).view("u1")
    return np.pad(data, (0, -len(data) % 8)).view("u8")


def encode(ids: np.ndarray, doc_ids: np.ndarray, lengths: np.ndarray, nulls: int = 0) -> np.ndarray:
    """The file of some documents as 64-bit words: header, doc_ids, where documents start, levels.

    ``ids`` (unsigned 32-bit) are those of all documents in a row. The first ``nulls`` documents have no doc_id.
    """
    sizes, levels = [], []
    while True:
        sizes.append(len(ids))
        more = ids >= 1 << _CHUNK
        bits = _words(np.packbits(more, bitorder="little"))
        bits = np.pad(bits, (0, -len(bits) % _BLOCK_WORDS))
        blocks = np.bitwise_count(bits).reshape(-1, _BLOCK_WORDS).sum(axis=1, dtype="u8")
        levels += [_words(ids.astype("u1")), bits, np.cumsum(blocks) - blocks]
        if not more.any():
            break
        ids = ids[more] >> _CHUNK
    header = np.array([len(doc_ids), nulls, len(sizes), *sizes], "u8")
    starts = np.concatenate([[0], np.cumsum(lengths)]).astype("u8")
    return np.concatenate([header, doc_ids.astype("i8").view("u8"), starts, *levels])


class TokenFile:
    """Read access to one file; only the touched parts of it are loaded."""

    def __init__(self, words: np.ndarray):
        documents, self.nulls, levels = (int(n) for n in words[:3])
        sizes, at = [int(n) for n in words[3 : 3 + levels]], 3 + levels

        def section(length: int) -> np.ndarray:
            nonlocal at
            at += length
            return words[at - length : at]

        self.doc_ids, self.starts = section(documents).view("i8"), section(documents + 1).view("i8")
        self.levels = []
        for size in sizes:
            blocks = -(-size // (64 * _BLOCK_WORDS))
            self.levels.append((section(-(-size // 8)).view("u1"), section(blocks * _BLOCK_WORDS), section(blocks)))

    @classmethod
    def open(cls, location: str) -> TokenFile:
        return cls(map_array(location, "u8"))

    def __len__(self) -> int:
        return int(self.starts[-1])

    @staticmethod
    def _rank(bits: np.ndarray, directory: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How many bits are set before each place."""
        if not len(directory):
            return np.zeros(len(places), np.int64)
        word, inside = places >> 6, (places & 63).astype("u8")
        # A place right after the last full block counts from the start of that block.
        block = np.minimum(word // _BLOCK_WORDS, len(directory) - 1)
        total = directory[block].astype(np.int64)
        for offset in range(_BLOCK_WORDS):
            at = block * _BLOCK_WORDS + offset
            total += np.where(at < word, np.bitwise_count(bits[at]), 0).astype(np.int64)
        partial = word < len(bits)
        below = (np.uint64(1) << inside[partial]) - np.uint64(1)
        total[partial] += np.bitwise_count(bits[word[partial]] & below)
        return total

    def take(self, places: np.ndarray) -> np.ndarray:
        """The tokens at any places of the file, in the order asked for."""
        places = np.asarray(places, np.int64)
        out, rows = np.zeros(len(places), "u4"), np.arange(len(places))
        for level, (chunks, bits, directory) in enumerate(self.levels):
            out[rows] |= chunks[places].astype("u4") << np.uint32(level * _CHUNK)
            more = bits[places >> 6] >> (places & 63).astype("u8") & np.uint64(1) > 0
            rows, places = rows[more], self._rank(bits, directory, places[more])
        return out

    def slice(self, low: int, high: int) -> np.ndarray:
        """Tokens ``low`` to ``high`` (exclusive): on every level they are neighbours too."""
        out, rows = np.zeros(high - low, "u4"), slice(None)
        for level, (chunks, bits, directory) in enumerate(self.levels):
            out[rows] |= chunks[low:high].astype("u4") << np.uint32(level * _CHUNK)
            more = np.unpackbits(bits.view("u1")[low // 8 : -(-high // 8)], bitorder="little")[low % 8 :][: high - low].view(bool)
            rows = np.flatnonzero(more) if level == 0 else rows[more]
            low, high = (int(n) for n in self._rank(bits, directory, np.array([low, high])))
        return out

    def document(self, number: int) -> np.ndarray:
        """All tokens of the file's ``number``-th document."""
        return self.slice(int(self.starts[number]), int(self.starts[number + 1]))


def write_tokens(docs: DataFrame, tokenizer: WordTokenizer, end_id: int, folder: str) -> None:
    """Tokenize ``text``, add ``end_id`` to each document and write a token store to a new ``folder``.

    Documents are stored in ascending order of ``doc_id``, a whole number; rows without one come first,
    and rows that share one keep their order in ``docs``. A null or empty text is one token, ``end_id``. Other columns are
    ignored. A task holds one file's ids in memory, or one document's if that is longer.
    """
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, place = TaskContext.get().partitionId(), 0
        doc_ids, encoded, size = [], [], 0

        def close() -> pd.DataFrame:
            known = np.array([0 if pd.isna(d) else d for d in doc_ids], "i8")
            ids = np.frombuffer(b"".join(encoded), "<u4")
            lengths = np.array([len(e) // 4 for e in encoded], "i8")
            file = save_array(folder, encode(ids, known, lengths, sum(map(pd.isna, doc_ids))))
            return pd.DataFrame([(part, place, file, len(doc_ids), len(ids))])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                doc_ids.append(doc_id)
                encoded.append(tokenizer.encode(text) + end)
                size += len(encoded[-1]) // 4
                if size >= FILE_TOKENS:
                    yield close()
                    doc_ids, encoded, size, place = [], [], 0, place + 1
        if doc_ids:
            yield close()

    # The row's place in the table keeps apart rows that share a doc_id, however many there are.
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.monotonically_increasing_id().alias("_row"))
    ordered = rows.repartitionByRange("doc_id", "_row").sortWithinPartitions("doc_id", "_row").drop("_row")
    files = write_table(ordered.mapInPandas(write, _FILES), folder + "/files")
    before = Window.orderBy("part", "place").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    first = F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first_token")
    write_table(files.select("file", first, "documents", "tokens"), folder + "/index")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a token store: doc_id, start (tokens of all documents before it) and ids (little-endian unsigned 32-bit numbers)."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for location, first in batch.itertuples(index=False):
                file = TokenFile.open(location)
                blocks = file.starts[:-1] // BLOCK_TOKENS
                cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1), len(blocks)]
                for low, high in zip(cuts, cuts[1:], strict=False):
                    starts = file.starts[low : high + 1]
                    ids = file.slice(int(starts[0]), int(starts[-1])).astype("<u4").tobytes()
                    at = (starts - starts[0]) * 4
                    doc_ids = pd.array(file.doc_ids[low:high], "Int64")
                    doc_ids[: max(file.nulls - low, 0)] = pd.NA
                    yield pd.DataFrame({"doc_id": doc_ids, "start": starts[:-1] + first, "ids": [ids[a:b] for a, b in zip(at, at[1:], strict=False)]})

    index = spark.read.parquet(folder + "/index").select("file", "first_token")
    # A task for each file: left to itself, Spark sees a tiny index and would read all files in one.
    return index.repartition(max(index.count(), 1)).mapInPandas(read, "doc_id long, start long, ids binary")
