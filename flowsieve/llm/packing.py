"""Packing documents into training sequences by powers of two.

Every document is cut into full sequences and, for the rest, the powers of two that its length is
made of. Each piece is a sequence of its own, so no sequence crosses documents and none needs
padding; sequences of equal length form a bucket from which batches are drawn.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.tokens import WordTokenizer

_ROWS = 500


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Lengths of a document's pieces, in order: ``longest`` as often as it fits, then powers of two."""
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer: WordTokenizer, end_id: int, longest: int = 2048) -> DataFrame:
    """Tokenize ``text``, add ``end_id`` to each document and cut it into sequences.

    ``longest`` must be a power of two. ``docs`` needs ``doc_id`` and ``text``; other columns are
    ignored. Returns one row per sequence: doc_id, start (the document's tokens before it), length,
    ids (little-endian unsigned 32-bit numbers), doc_tokens, sequence_id and offset, always 0. A null or
    empty text is one sequence that holds ``end_id``. Repeated rows are packed one by one.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), _ROWS):
                rows = []
                for doc_id, text in batch.iloc[low : low + _ROWS].itertuples(index=False):
                    ids, start = tokenizer.encode(text) + end, 0
                    for length in piece_lengths(len(ids) // 4, longest):
                        rows.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4))
                        start += length
                yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens"]).astype({"doc_id": batch["doc_id"].dtype})

    columns = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = columns.mapInPandas(cut, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long")
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_buckets(sequences: DataFrame, folder: str) -> None:
    """Write packed sequences to a new folder with one sub-folder for each length, to batch from."""
    sequences.write.partitionBy("length").parquet(folder)
