"""Language identification by the nearest centroid of TF-IDF vectors of byte n-grams.

Each text becomes a normalised vector of hashed one- and three-byte sequences. Every
language has several centroids, found by clustering a bounded sample of labelled texts; the
language of the centroid with the largest cosine wins, and texts far from all are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.samples import training_texts
from llm.tables import in_fold, read
from llm.textarrays import text_chunks

SLOTS = 4096
CENTROIDS = 4
#: The centroids are fitted on about this many labelled texts at most, chosen by hash.
TRAINING_TEXTS = 4000
#: A text is rejected if its best cosine is below this part of what 99 of 100 sample texts reach.
REJECT_BELOW = 0.15
UNDETERMINED = "und"
_ROWS = 512
_NO_LETTER = np.ones(256, bool)
_NO_LETTER[[*range(97, 123), *range(128, 256)]] = False


class LanguageModel(NamedTuple):
    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray  #: of each centroid
    least: float


def ngram_counts(column: pa.Array) -> Iterator[np.ndarray]:
    """Blocks of rows: how often each slot's n-grams occur in each text.

    Runs of ASCII characters that are no letters count as one blank.
    """
    for chunk in text_chunks(column):
        blank = _NO_LETTER[chunk.data]
        keep = ~blank
        keep[1:] |= ~blank[:-1]
        chunk = chunk._replace(data=np.where(blank, 32, chunk.data)[keep], offsets=np.concatenate([[0], np.cumsum(keep)])[chunk.offsets])
        data = chunk.data.astype(np.uint32)
        three = (data[:-2] | data[1:-1] << 8 | data[2:] << 16) * np.uint32(2654435761) >> np.uint32(20)
        for first in range(0, chunk.last - chunk.first, _ROWS):
            offsets = chunk.offsets[first:first + _ROWS + 1]
            n, size = len(offsets) - 1, np.diff(offsets)
            row = np.repeat(np.arange(n) * SLOTS, size)
            slots = [row + data[offsets[0]:offsets[-1]]]
            inside = np.arange(offsets[0], offsets[-1]) + 2 < np.repeat(offsets[1:], size)
            slots.append(row[inside] + three[offsets[0]:offsets[-1]][inside[:max(0, len(three) - offsets[0])]])
            yield np.bincount(np.concatenate(slots), minlength=n * SLOTS).reshape(n, SLOTS)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    rows = np.sqrt(counts.astype(np.float32)) * idf
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """The IDF of every slot over all training texts."""
    def held(batches):
        for batch in batches:
            total, n = np.zeros(SLOTS + 1, np.int64), 0
            for counts in ngram_counts(batch.column(0)):
                total[:SLOTS] += (counts > 0).sum(0)
                n += len(counts)
            total[SLOTS] = n
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(SLOTS + 1)), pa.array(total)], ["slot", "n"])

    n = np.zeros(SLOTS + 1)
    for row in texts.select(F.lower("text")).mapInArrow(held, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect():
        n[row["slot"]] = row["n"]
    return (np.log((n[SLOTS] + 1) / (n[:SLOTS] + 1)) + 0.1).astype(np.float32)


def _clustered(rows: np.ndarray, k: int) -> np.ndarray:
    """Unit centroids of up to ``k`` clusters by cosine, started from rows far from each other."""
    chosen = [rows.mean(0)]
    for _ in range(min(k, len(rows)) - 1):
        chosen.append(rows[np.argmin(np.max(rows @ np.stack(chosen).T, axis=1))])
    centres = np.stack(chosen)
    for _ in range(10):
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
        own = np.argmax(rows @ centres.T, axis=1)
        centres = np.stack([rows[own == i].mean(0) if np.any(own == i) else centres[i] for i in range(len(centres))])
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)


def training_sample(known: DataFrame) -> DataFrame:
    """About TRAINING_TEXTS different (label, text) rows of ``known(lang, text)``, and 50 at least of each language."""
    share = F.greatest(F.lit(TRAINING_TEXTS) / F.col("total"), F.lit(50) / F.col("own"))
    return training_texts(known, known.select(F.col("lang").alias("label"), F.xxhash64("text").alias("text_hash")), share)


def _sparse_rows(texts: DataFrame, idf: np.ndarray) -> pa.Table:
    """(label, slots, weights) of the filled slots of every text's vector."""
    def count(batches):
        for batch in batches:
            slots, weights = [], []
            for block in ngram_counts(batch.column("text")):
                for row in _vectors(block, idf):
                    filled = np.flatnonzero(row)
                    slots.append(filled.astype(np.int16).tobytes())
                    weights.append(row[filled].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(slots, pa.binary()), pa.array(weights, pa.binary())], ["label", "slots", "weights"])

    return texts.mapInArrow(count, "label string, slots binary, weights binary").toArrow()


def _dense(rows: pa.Table) -> np.ndarray:
    out = np.zeros((rows.num_rows, SLOTS), np.float32)
    for i, (slots, weights) in enumerate(zip(rows["slots"].to_pylist(), rows["weights"].to_pylist())):
        out[i, np.frombuffer(slots, np.int16)] = np.frombuffer(weights, np.float32)
    return out


def fit_languages(documents: DataFrame) -> LanguageModel | None:
    """Learns from the text and lang of the given rows; None if none has both and a letter."""
    known = documents.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text")
    sample = training_sample(known)
    if sample.isEmpty():
        return None
    idf = _inverse_frequencies(known)
    rows = _sparse_rows(sample.select("label", F.lower("text").alias("text")), idf).sort_by([("label", "ascending"), ("slots", "ascending"), ("weights", "ascending")])
    label = rows["label"].to_numpy().astype(str)
    found = {name: _clustered(_dense(rows.filter(pa.array(label == name))), CENTROIDS) for name in np.unique(label)}
    centroids = np.concatenate(list(found.values())).astype(np.float32)
    best = np.concatenate([np.max(_dense(rows.slice(i, _ROWS)) @ centroids.T, axis=1) for i in range(0, rows.num_rows, _ROWS)])
    return LanguageModel(idf, centroids, np.repeat(list(found), [len(c) for c in found.values()]), REJECT_BELOW * float(np.quantile(best, 0.01)))


def identified(documents: DataFrame, model: LanguageModel | None, columns: list[str]) -> DataFrame:
    """``columns`` of each document with lang_pred, score (the best cosine) and rejected.

    A text that is null or has no letter is ``und`` with score 0 and rejected; so is every
    text if nothing could be learned. Only the text is looked at.
    """
    names = [f"own_{i}" for i in range(len(columns))]
    rows = documents.select(*(F.col(c).alias(n) for c, n in zip(columns, names)), F.lower("text").alias("read"),
                            F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def judge(batches):
        known = shared.value
        for batch in batches:
            if not len(batch):
                continue
            if known is None:
                name, score = np.full(len(batch), UNDETERMINED), np.zeros(len(batch))
            else:
                cosines = np.concatenate([_vectors(block, known.idf) @ known.centroids.T for block in ngram_counts(batch.column("read"))])
                best = np.argmax(cosines, axis=1)
                letters = batch.column("has_letter").to_numpy(zero_copy_only=False)
                name = np.where(letters, known.languages[best], UNDETERMINED)
                score = np.where(letters, np.clip(cosines[np.arange(len(best)), best], 0, 1), 0).astype(float)
            rejected = (name == UNDETERMINED) | (score < (known.least if known else 0))
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(name.astype(object), pa.string()), pa.array(score), pa.array(rejected)],
                                             [*names, "lang_pred", "score", "rejected"])

    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(judge, ", ".join([*(f"{n} {types[n]}" for n in names), "lang_pred string, score double, rejected boolean"])) \
        .withColumnsRenamed(dict(zip(names, columns)))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every text of ``documents``, learned from four fifths of them."""
    documents = read(spark, root, "documents", "doc_id", "lang", "text")
    held_out = in_fold(5, 0)
    model = fit_languages(documents.where(~held_out))
    return identified(documents, model, ["doc_id"]).withColumn("held_out", held_out)
