"""Token counts by section, from one encoding of the whole text.

A text is encoded once, so tokens are those a model would see. Their byte offsets are then
joined with the offsets of the text's sections, and a token that crosses a boundary counts
where its rule says. Counts of the sections therefore add up to the count of the text.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.tables import read
from llm.textarrays import text_chunks

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary's tokenizer parts a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("start", "most")


@lru_cache(maxsize=2)
def tokenizer(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder of a rank file's content and the length of each token in bytes."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    sizes = np.zeros(max(table.values()) + 1, np.int64)
    for token, rank in table.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}), sizes


def allocated(ends: np.ndarray, bounds: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section, given the end of every token and the start of every section.

    ``start``: a token belongs to the section of its first byte. ``most``: to the section
    that holds most of its bytes, the earlier one if two hold as many.
    """
    starts = np.concatenate([[0], ends])[:-1].astype(np.int64)
    own = np.searchsorted(bounds, starts, "right") - 1
    if rule == "most":
        last = np.searchsorted(bounds, ends, "left") - 1
        for token in np.flatnonzero(last > own):
            cuts = np.clip(np.append(bounds[own[token]:last[token] + 1], ends[token]), starts[token], ends[token])
            own[token] += int(np.argmax(np.diff(cuts)))
    return np.bincount(own, minlength=len(bounds))


def section_tokens(rows: DataFrame, ranks: bytes, rule: str = "start") -> DataFrame:
    """(doc_id, section, first_byte, n_bytes, n_tokens) for each line of each text.

    A line's break belongs to it. A null or empty text is one section without tokens.
    ``rule`` says where a token that spans a line break counts, see ``allocated``.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    shared = rows.sparkSession.sparkContext.broadcast(ranks)

    def count(batches):
        encoder, sizes = tokenizer(shared.value)
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                parts = []
                for i in range(chunk.last - chunk.first):
                    data = chunk.data[chunk.offsets[i]:chunk.offsets[i + 1]]
                    bounds = np.concatenate([[0], np.flatnonzero(data == 10) + 1])
                    bounds = bounds[:1 + np.searchsorted(bounds[1:], len(data))]
                    ends = np.cumsum(sizes[encoder.encode_ordinary(data.tobytes().decode("utf-8", "replace"))])
                    parts.append((bounds, np.diff(np.append(bounds, len(data))), allocated(ends, bounds, rule)))
                n = [len(b) for b, *_ in parts]
                row = pa.array(np.repeat(np.arange(chunk.first, chunk.last), n))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(row), pa.array(np.concatenate([np.arange(k) for k in n])), *(pa.array(np.concatenate(x)) for x in zip(*parts))],
                    ["doc_id", "section", "first_byte", "n_bytes", "n_tokens"])

    return rows.select(F.col("doc_id").cast("long"), "text") \
        .mapInArrow(count, "doc_id long, section long, first_byte long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every line of every text of ``documents``.

    ``vocabulary`` is a rank file; by default the one in the folder that TOKENIZER_DIR names.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        ranks = file.read()
    return section_tokens(read(spark, root, "documents", "doc_id", "text"), ranks)
