"""Sorted arrays too large to broadcast: files in the shared folder that tasks memory-map.

A task writes each array under a name of its own and returns that name, so files of lost or
repeated attempts are never read. On a mounted shared folder the file itself is mapped and its
pages are shared by all workers of a machine; from an object store it is first fetched once
into the worker's temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame


def save_array(folder: str, values: np.ndarray) -> str:
    """Write ``values`` as a new file under ``folder`` (a path or URI); returns its location."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}.bin"
    with store.open_output_stream(f"{path}/{name}") as out:
        out.write(np.ascontiguousarray(values).data.cast("B") if len(values) else b"")
    return f"{folder}/{name}"


@lru_cache(maxsize=100_000)
def map_array(location: str, dtype: str) -> np.ndarray:
    """The array that ``save_array`` wrote, mapped read-only."""
    store, path = fs.FileSystem.from_uri(location)
    if store.get_file_info(path).size == 0:
        return np.empty(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, mode="r")
    with tempfile.NamedTemporaryFile() as local:
        with store.open_input_stream(path) as source:
            while block := source.read(1 << 24):
                local.write(block)
        local.flush()
        return np.memmap(local.name, dtype, mode="r")


def compressed(columns: list[np.ndarray]) -> bytes:
    """Columns of one length, each byte plane compressed by itself. Keys in order compress far better as their differences."""
    size = len(columns[0])
    planes = [np.ascontiguousarray(p) for c in columns for p in np.ascontiguousarray(c).view("u1").reshape(size, -1).T]
    parts = [pa.compress(p, "zstd", asbytes=True) if p.any() else b"" for p in planes]
    return np.array([size, *map(len, parts)], "u4").tobytes() + b"".join(parts)


def decompressed(data: bytes | np.ndarray, dtypes: list[str]) -> list[np.ndarray]:
    """The columns that ``compressed`` was given."""
    widths = [np.dtype(t).itemsize for t in dtypes]
    size, *lengths = np.frombuffer(data, "u4", 1 + sum(widths)).tolist()
    at, view, columns = 4 + 4 * len(lengths), memoryview(data), []
    for dtype, width in zip(dtypes, widths, strict=True):
        planes = np.zeros((size, width), "u1")
        for i in range(width):
            if length := lengths.pop(0):
                planes[:, i] = np.frombuffer(pa.decompress(view[at : at + length], size, "zstd"), "u1")
                at += length
        columns.append(planes.reshape(-1).view(dtype))
    return columns


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def save_sorted(keys: DataFrame, folder: str) -> list[tuple[int, int, str, int]]:
    """Save the one bigint column of ``keys`` as sorted files: smallest key, largest key, location, number of keys."""
    (name,) = keys.columns

    def save(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [batch[name].to_numpy() for batch in batches]
        if parts and len(values := np.concatenate(parts)):
            yield pd.DataFrame([(values[0], values[-1], save_array(folder, values), len(values))])

    ranged = keys.repartitionByRange(name).sortWithinPartitions(name)
    return [tuple(r) for r in ranged.mapInPandas(save, "low long, high long, file string, size long").collect()]


def located(distinct: np.ndarray, files: list[tuple[int, int, str, int]]) -> np.ndarray:
    """Where the files of ``save_sorted``, one after another, hold each of ``distinct`` (int64, in order); -1 if nowhere."""
    found, first = np.full(len(distinct), -1, "i8"), 0
    for low, high, file, size in files:
        a, b = np.searchsorted(distinct, low), np.searchsorted(distinct, high, "right")
        if a < b:
            known = map_array(file, "i8")
            at = np.searchsorted(known, distinct[a:b])
            found[a:b] = np.where(known[at] == distinct[a:b], first + at, found[a:b])
        first += size
    return found


def contained(keys: np.ndarray, files: list[tuple[int, int, str, int]]) -> np.ndarray:
    """Which of ``keys`` (int64) the files of ``save_sorted`` hold."""
    distinct, back = np.unique(keys, return_inverse=True)
    return (located(distinct, files) >= 0)[back]
