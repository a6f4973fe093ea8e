"""Token files against the ids that went in."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from flowsieve.llm import token_files
from flowsieve.llm.jobs import default_tokenizer
from flowsieve.workspace import run_dir


@pytest.mark.parametrize("largest", [3, 255, 256, 49_407, 2**32 - 1])
@pytest.mark.parametrize("size", [0, 1, 63, 64, 512, 1024, 5000])
def test_any_token_is_found_at_once(largest, size):
    rng = np.random.default_rng(size)
    ids = rng.integers(0, largest, size, "u4", endpoint=True)
    ids[::2] %= 200
    cut = size // 3
    file = token_files.TokenFile(token_files.encode(ids, np.array([5, 9]), np.array([cut, size - cut])))
    assert len(file) == size
    places = rng.permutation(size)
    assert (file.take(places) == ids[places]).all()
    assert (file.document(0) == ids[:cut]).all() and (file.document(1) == ids[cut:]).all()
    for low, high in [(0, 0), (size // 2, size), (size // 5, size // 4), (size, size)]:
        assert (file.slice(low, high) == ids[low:high]).all()


def test_round_trip_in_order_of_doc_id(spark, monkeypatch):
    draw = random.Random(2)
    texts = [" ".join(draw.choices(["Hello", "wörld", "#2", "<|endoftext|>", "日本", "it's"], k=draw.randint(0, 30))) for _ in range(60)]
    rows = [(1000 - 7 * i, t, "clash", 1) for i, t in enumerate(texts)]
    rows += [(2000, None, None, None), (2001, "", None, None), (-5, "word " * 100_000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, start int").repartition(4)
    monkeypatch.setattr(token_files, "FILE_TOKENS", 300)
    folder = run_dir(spark, "token_files")
    token_files.write_tokens(docs, default_tokenizer(spark), 2, folder)
    found = token_files.read_documents(spark, folder).orderBy("start").collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start = 0
    for row, (doc_id, text, *_) in zip(found, sorted(rows), strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)


def test_rows_without_or_with_equal_doc_ids_all_stay(spark):
    rows = [(None, "first"), (3, "x"), (3, "y"), (3, "x"), (None, "second"), (1, "z")]
    folder = run_dir(spark, "token_files")
    token_files.write_tokens(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), default_tokenizer(spark), 2, folder)
    found = token_files.read_documents(spark, folder).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, 1, 3, 3, 3]
    assert found[3].ids == found[5].ids != found[4].ids


def test_no_documents(spark):
    folder = run_dir(spark, "token_files")
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), default_tokenizer(spark), 2, folder)
    assert token_files.read_documents(spark, folder).collect() == []
