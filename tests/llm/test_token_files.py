"""Token files: ids equal those of encoding each whole text, and any range reads back."""

from __future__ import annotations

import io
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from llm import token_files
from llm.token_files import BLOCK, TokenFile, TokenWriter, read_token_files, write_token_files
from text_rows import documents, odd_texts


@pytest.fixture(scope="module")
def vocabulary() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY), encoding="utf-8") as file:
        return file.read()


def _file(documents_ids: list[np.ndarray]) -> TokenFile:
    sink = io.BytesIO()
    writer = TokenWriter(sink)
    for i, ids in enumerate(documents_ids):
        writer.add(np.array([(i, 1, len(ids))], token_files._DOCUMENT), ids)
    assert writer.close() == (len(documents_ids), sum(map(len, documents_ids)))
    return TokenFile(pa.BufferReader(sink.getvalue()))


@pytest.mark.parametrize("high", [1, 2, 300, 50_000, 1 << 32])
def test_any_range_reads_back(high):
    rng = np.random.default_rng(high)
    parts = [rng.integers(0, high, n, dtype=np.uint64).astype(np.uint32) for n in (0, 1, BLOCK - 1, 5000, 0, 3)]
    for part in parts:
        part[:len(part) // 50] = high - 1
    every, file = np.concatenate(parts), _file(parts)
    for first, last in [(0, len(every)), (0, 0), (1, 2), (BLOCK - 1, BLOCK + 1), (2000, 5500), (len(every) - 1, len(every))]:
        assert (file.ids(first, last) == every[first:last]).all()


def test_outliers_stay_out_of_the_packed_width():
    ids = np.tile(np.arange(8, dtype=np.uint32), BLOCK // 8) + 100
    ids[[5, 77]] = 4_000_000_000
    file = _file([ids])
    assert (int(file.index["width"][0]), int(file.index["exceptions"][0]), int(file.index["least"][0])) == (3, 2, 100)
    assert (file.ids(0, BLOCK) == ids).all()


def test_ids_equal_those_of_whole_texts(spark, vocabulary, tmp_path):
    # texts made up to hold what could join over a break: contractions, marks, special tokens, control bytes
    odd = ["it's he'll,'s ,'re 'S", "áb é,x .̸≠", "x<|endoftext|>y <|startoftext|>", "a\x01b \x01", "1234,5.6e7_a-b",
           "(the).end of line\x85x", "İstanbul ΣΑΣ, ǅ", "\U0001f600,a\U0001f600 ,", "<|notspecial|>"]
    texts = odd_texts(random.Random(3)) + odd
    ids = [None, 5, 5, *range(100, 97 + len(texts))]
    files = write_token_files(documents(spark, texts, ids=ids), vocabulary, str(tmp_path / "ids"))
    got = read_token_files(files).orderBy("start").collect()
    tokenizer = Tokenizer.from_str(vocabulary)
    want = sorted((i is not None, i or 0, np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes())
                  for i, t in zip(ids, texts))
    assert sorted((r.doc_id is not None, r.doc_id or 0, bytes(r.ids)) for r in got) == want
    assert [r.doc_id for r in got] == sorted(ids, key=lambda i: (i is not None, i or 0))
    start = 0
    for row in got:
        assert row.start == start
        start += len(row.ids) // 4


def test_no_documents_make_no_files(spark, vocabulary, tmp_path):
    files = write_token_files(documents(spark, ["x"]).limit(0), vocabulary, str(tmp_path / "ids"))
    assert files.count() == 0 and read_token_files(files).count() == 0
