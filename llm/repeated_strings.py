"""Removal of long byte strings that occur more than once in a collection.

Every byte covered by a 400-byte string that also starts somewhere else goes. Strings are
compared by 64-bit rolling hashes that Spark groups, so no suffix array is built and
positions are not sorted; neighbouring start positions are compared as one block until they
differ.

For a block of start positions, ``core`` ranks the string that all its 400-byte windows
have in common, and ``whole`` the string they cover together. A core that occurs once ends
the block: none of its windows is repeated. A whole that occurs twice ends it too: all of
them are. What is left is split into smaller blocks, whose cores are longer: 145, then 385,
then all 400 bytes, where core and whole are the same. Blocks start from positions that the
text itself selects (the least hash in each stretch), so copies are cut alike wherever they stand.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwork.sources.sinks import materialize
from llm.tables import TEXT_KEY, distinct_texts, read, with_text_key
from llm.textarrays import Chunk, RollingHash, drop_powers, mix, text_chunks

LENGTH = 400
#: Start positions in a block at each step; cores are LENGTH + 1 minus this long.
BLOCKS = (256, 16, 1)
_GRAM = 16
_BLOCK_TYPE = "core long, whole long, anchor int, low int, high int"


def _least_in_reach(keys: np.ndarray, reach: int) -> np.ndarray:
    """The least of each ``reach`` consecutive keys."""
    n = len(keys) - reach + 1
    rows = np.concatenate([keys, np.full(-len(keys) % reach, np.iinfo(np.int64).max)]).reshape(-1, reach)
    ahead = np.minimum.accumulate(rows, 1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[reach - 1:reach - 1 + n])


def _ranked(hashes: RollingHash, anchor, low, high, size: int, salt) -> tuple[np.ndarray, np.ndarray]:
    """Core and whole of blocks of starts ``low`` to ``high``, all within ``size`` of the anchor's block."""
    block = (anchor - high) // size
    start = anchor - block * size  # the last start that the block can hold
    core = mix(hashes.ranges(start, start - size + 1 + LENGTH) + block.astype(np.uint64) + np.asarray(salt, np.uint64))
    shape = (anchor - low).astype(np.uint64) * np.uint64(1 << 20) + (anchor - high).astype(np.uint64)
    return core, mix(hashes.ranges(low, high + LENGTH) + mix(shape))


def _first_blocks(chunk: Chunk) -> tuple[np.ndarray, ...]:
    """(text, core, whole, anchor, low, high) of the first blocks; positions count from the text's start."""
    reach = BLOCKS[0]
    hashes = RollingHash(chunk.data)
    keys = ((hashes.all_of(_GRAM) >> np.uint64(33)).astype(np.int64) << 31) | np.arange(len(chunk.data) - _GRAM + 1)
    start = np.arange(len(chunk.data) - LENGTH + 1)
    anchor = _least_in_reach(keys, reach)[:len(start)] & ((1 << 31) - 1)
    text = np.repeat(np.arange(len(chunk.offsets) - 1), np.diff(chunk.offsets))[:len(start)]
    inside = start + LENGTH <= chunk.offsets[text + 1]
    start, anchor, text = start[inside], anchor[inside], text[inside]
    if not len(start):
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])
    first = np.flatnonzero(new)
    low, high = start[first], start[np.append(first[1:], len(start)) - 1]
    anchor, text = anchor[first], text[first]
    core, whole = _ranked(hashes, anchor, low, high, reach, 0)
    base = chunk.offsets[text]
    return text, core, whole, anchor - base, low - base, high - base


def _split(hashes: RollingHash, blocks: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Blocks (core, anchor, low, high) cut into blocks of up to ``size`` starts."""
    parent, anchor, low, high = blocks
    first, last = (anchor - high) // size, (anchor - low) // size
    n = last - first + 1
    of = np.repeat(np.arange(len(n)), n)
    part = first[of] + np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
    anchor = anchor[of]
    low, high = np.maximum(low[of], anchor - part * size - size + 1), np.minimum(high[of], anchor - part * size)
    core, whole = _ranked(hashes, anchor, low, high, size, parent[of].view(np.uint64))
    return core, whole, anchor, low, high


def _batch(keys: list[pa.Array], columns: list[np.ndarray]) -> pa.RecordBatch:
    core, whole, *places = columns
    return pa.RecordBatch.from_arrays(
        [*keys, pa.array(core.view(np.int64)), pa.array(whole.view(np.int64)), *(pa.array(x.astype(np.int32)) for x in places)],
        [*TEXT_KEY, "core", "whole", "anchor", "low", "high"])


def _first_step(documents: DataFrame) -> DataFrame:
    def rank(batches):
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                if len(chunk.data) >= LENGTH:
                    text, *columns = _first_blocks(chunk)
                    rows = pa.array(text + chunk.first)
                    yield _batch([batch.column(k).take(rows) for k in TEXT_KEY], columns)
            drop_powers()

    return with_text_key(documents.select("text")).where(F.col("text_bytes") >= LENGTH) \
        .mapInArrow(rank, f"text_hash long, text_bytes long, {_BLOCK_TYPE}")


def _next_step(texts: DataFrame, undecided: DataFrame, size: int) -> DataFrame:
    """Ranks the smaller blocks of what is undecided; a text's blocks travel to it as one row."""
    def rank(batches):
        for batch in batches:
            blocks = batch.column("blocks")
            for chunk in text_chunks(batch.column("text"), 1):  # one text at a time
                mine = blocks[chunk.first].values
                fields = np.stack([mine.field(k).to_numpy().astype(np.int64) for k in ("core", "anchor", "low", "high")])
                columns = _split(RollingHash(chunk.data), fields, size)
                row = pa.array(np.full(len(columns[0]), chunk.first))
                yield _batch([batch.column(k).take(row) for k in TEXT_KEY], columns)
            drop_powers()

    per_text = undecided.groupBy(TEXT_KEY).agg(F.collect_list(F.struct("core", "anchor", "low", "high")).alias("blocks"))
    return texts.join(per_text, TEXT_KEY).select(*TEXT_KEY, "text", "blocks") \
        .mapInArrow(rank, f"text_hash long, text_bytes long, {_BLOCK_TYPE}")


def repeated_spans(documents: DataFrame) -> DataFrame:
    """(text_hash, text_bytes, spans): byte ranges of each text that repeated strings cover.

    Spans may overlap. Only texts that have any are returned.
    """
    found, texts = [], None
    blocks = _first_step(documents)
    for step, size in enumerate(BLOCKS):
        blocks = materialize(blocks, "blocks")
        kinds = blocks.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min(F.struct(*TEXT_KEY, "anchor", "low", "high")).alias("at"))
        cores = kinds.groupBy("core").agg(F.sum("n").alias("total"), F.count("*").alias("kinds")).where("total > 1")
        kinds = materialize(kinds.join(cores, "core"), "kinds")
        again = kinds.where("n > 1").select("core", "whole")
        found.append(blocks.join(again, ["core", "whole"]).select(*TEXT_KEY, "low", (F.col("high") + LENGTH).alias("end")))
        if size > 1:
            # one block stands for all of its kind, and partners of an undecided block must be split with it
            undecided = kinds.where("kinds > 1").select("core", "at.*")
            if texts is None:
                texts = materialize(distinct_texts(documents).join(undecided.select(TEXT_KEY).distinct(), TEXT_KEY), "open_texts")
            blocks = _next_step(texts, undecided, BLOCKS[step + 1])
    spans = found[0].union(found[1]).union(found[2]).distinct()
    return materialize(spans.groupBy(TEXT_KEY).agg(F.collect_list(F.struct("low", "end")).alias("spans")), "spans")


def _kept(data: np.ndarray, spans) -> tuple[np.ndarray, int]:
    """Mask of the bytes that stay, and the number of maximal removed runs."""
    depth = np.zeros(len(data) + 1, np.int64)
    if spans is not None:
        np.add.at(depth, spans.field("low").to_numpy(), 1)
        np.add.at(depth, spans.field("end").to_numpy(), -1)
    gone = np.cumsum(depth)[:-1] > 0
    return ~gone, int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (len(gone) > 0 and gone[0]))


def without_repeats(documents: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of each document with n_bytes, n_removed, n_spans, kept_sha256 and kept, the remaining bytes.

    A null text counts as empty, and texts under 400 bytes stay whole. All copies of a
    repeated string go, the first one too. Rows are matched by their text, so repeated or
    null ids and other columns play no part.
    """
    own = [c for c in columns if c != "text"]
    keyed = with_text_key(documents.select(*own, "text").withColumnsRenamed({c: f"own_{i}" for i, c in enumerate(own)}))
    joined = keyed.join(repeated_spans(documents), TEXT_KEY, "left").drop(*TEXT_KEY)
    names = [f"own_{i}" for i in range(len(own))]

    def cut(batches):
        for batch in batches:
            spans, out = batch.column("spans"), []
            for chunk in text_chunks(batch.column("text"), 1):
                for i in range(chunk.first, chunk.last):
                    data = chunk.data[chunk.offsets[i - chunk.first]:chunk.offsets[i - chunk.first + 1]]
                    mask, runs = _kept(data, spans[i].values if spans[i].is_valid else None)
                    rest = data[mask].tobytes()
                    out.append((len(data), len(data) - len(rest), runs, hashlib.sha256(rest).hexdigest(), rest))
            made = [pa.array(x, kind) for x, kind in zip(zip(*out), [pa.int64()] * 3 + [pa.string(), pa.binary()])]
            if out:
                yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in names), *made],
                                                 [*names, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    types = {f.name: f.dataType.simpleString() for f in keyed.schema}
    schema = ", ".join([*(f"{k} {types[k]}" for k in names), "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"])
    return joined.mapInArrow(cut, schema).withColumnsRenamed(dict(zip(names, own)))


def repeated_string_removal(spark: SparkSession, root: str) -> DataFrame:
    """What repeated 400-byte strings take from each text of the whole ``documents`` table."""
    return without_repeats(read(spark, root, "documents", "doc_id", "text"), ["doc_id"]).drop("kept")
