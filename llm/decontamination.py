"""Benchmark decontamination: finds documents that hold passages of evaluation items.

Every place of every text starts a window as long as an item, and gets the 64-bit SimHash
of the window's words. A multi-index over four 16-bit blocks finds every item fingerprint
within the Hamming radius: eleven differing bits leave at least one block with two or
fewer, and the index lists each item under all block values that near. Candidates count
only if the weighted five-word shingles of item and passage reach the similarity.

A text too short for an item's window is compared with the item as a whole, if they share a
shingle and their lengths allow the similarity.
"""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.tables import TEXT_KEY, read, with_text_key
from llm.textarrays import Words, mix, shingles_of, text_chunks, words_of

SHINGLE_WORDS = 5
SIMILARITY = 0.75
RADIUS, BLOCKS, BLOCK_BITS = 11, 4, 16
#: Items searched for in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 5000
#: Words in at least this share of the items tell little and weigh less.
COMMON_SHARE, RARE_WEIGHT = 0.03, 4
#: Window sizes grow by this factor; an item is found by its first and its last words.
SIZE_STEP, LONGEST_WINDOW = 1.2, 4096
_CHUNK = 1 << 18


def _sizes(longest: int) -> np.ndarray:
    sizes = [SHINGLE_WORDS]
    while sizes[-1] < min(longest, LONGEST_WINDOW):
        sizes.append(max(sizes[-1] + 1, int(sizes[-1] * SIZE_STEP)))
    return np.minimum(sizes, LONGEST_WINDOW)


class BitSums:
    """SimHashes of any run of words, from running sums of the words' weighted hash bits.

    Several sums share a 64-bit number, ``lane`` bits each. Numbers may wrap, but the
    difference of two is exact as long as a window's weights fit a lane.
    """

    def __init__(self, codes: np.ndarray, common: np.ndarray, longest: int):
        self.lane = lane = 8 if longest * RARE_WEIGHT < 1 << 8 else 16
        bits = 64 // lane  # of a hash in one number
        self.ones = sum(1 << lane * k for k in range(bits))
        values = np.arange(1 << bits, dtype=np.uint64)
        spread = sum(((values >> np.uint64(k)) & np.uint64(1)) << np.uint64(lane * k) for k in range(bits))
        weight = np.where(_within(common, codes), 1, RARE_WEIGHT).astype(np.uint64)
        hashes = mix(codes)
        self.sums = np.zeros((lane, len(codes) + 1), np.uint64)
        for k in range(lane):
            part = (hashes >> np.uint64(bits * k)) & np.uint64((1 << bits) - 1)
            np.cumsum(spread[part] * weight, out=self.sums[k, 1:])
        self.weights = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weight)])

    def windows(self, size: int) -> np.ndarray:
        """The SimHash of the ``size`` words from each word on: a bit is set if most weight has it."""
        lane, bits = self.lane, 64 // self.lane
        # added to a sum, this carries into the lane's top bit if the sum is over half the weight
        lift = np.uint64((1 << lane - 1) - 1) - (self.weights[size:] - self.weights[:-size]) // np.uint64(2)
        lift *= np.uint64(self.ones)
        gather = np.uint64(sum(1 << 64 - bits - (lane - 1) * k for k in range(bits)))  # top bits, side by side
        found = np.zeros(len(lift), np.uint64)
        for k, sums in enumerate(self.sums):
            top = sums[size:] - sums[:-size]
            top += lift
            top >>= np.uint64(lane - 1)
            top &= np.uint64(self.ones)
            top *= gather
            top >>= np.uint64(64 - bits)
            top <<= np.uint64(bits * k)
            found |= top
        return found


def _within(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return table[np.minimum(np.searchsorted(table, codes), len(table) - 1)] == codes if len(table) else np.zeros(len(codes), bool)


class HammingIndex:
    """All fingerprints within RADIUS of a query, by the blocks they share up to a few bits."""

    def __init__(self, fingerprints: np.ndarray):
        self.fingerprints = fingerprints
        flips = [sum(1 << b for b in c) for k in range(RADIUS // BLOCKS + 1) for c in combinations(range(BLOCK_BITS), k)]
        near = fingerprints.view(np.uint16).reshape(-1, BLOCKS)[:, :, None] ^ np.array(flips, np.uint16)
        self.lists = []
        for block in range(BLOCKS):
            value, owner = near[:, block].ravel(), np.repeat(np.arange(len(fingerprints)), len(flips))
            counts = np.bincount(value, minlength=1 << BLOCK_BITS)
            self.lists.append((np.concatenate([[0], np.cumsum(counts)]), owner[np.argsort(value, kind="stable")], counts > 0))

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, fingerprint) positions of all pairs within the radius, some more than once."""
        found = []
        for block, (bounds, owner, listed) in enumerate(self.lists):
            value = queries.view(np.uint16)[block::BLOCKS]
            hit = np.flatnonzero(listed[value])
            value = value[hit].astype(np.int64)
            n = bounds[value + 1] - bounds[value]
            row = np.repeat(hit, n)
            member = owner[np.repeat(bounds[value] - (np.cumsum(n) - n), n) + np.arange(len(row))]
            near = np.bitwise_count(queries[row] ^ self.fingerprints[member]) <= RADIUS
            found.append((row[near], member[near]))
        return tuple(np.concatenate(x) for x in zip(*found))


def _shingles(codes: np.ndarray) -> Counter:
    one = Words(np.zeros(0), np.zeros(0), np.zeros(len(codes), np.int64), np.array([0, len(codes)]), codes)
    return Counter(shingles_of(one, SHINGLE_WORDS)[1].tolist())


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity; a shingle weighs as often as it occurs."""
    both = sum((a & b).values())
    return both / max(1, sum(a.values()) + sum(b.values()) - both)


class Items:
    """Benchmark items ready for the search; built once, then sent to every task."""

    def __init__(self, ids: list, texts: list[str]):
        words = [words_of(chunk).code for chunk in text_chunks(pa.array(texts, pa.string()), 1)] if texts else []
        kept = [(i, w) for i, w in zip(ids, words) if len(w) >= SHINGLE_WORDS]
        self.ids, self.codes = [i for i, _ in kept], [w for _, w in kept]
        self.shingles = [_shingles(w) for w in self.codes]
        held = Counter(c for w in self.codes for c in np.unique(w).tolist())
        self.common = np.sort(np.array([c for c, n in held.items() if n >= max(2, COMMON_SHARE * len(kept))], np.uint64))
        self.windows = []
        sizes = _sizes(max(map(len, self.codes), default=0))
        fits = np.searchsorted(sizes, [len(w) for w in self.codes], "right") - 1
        self.fit, self.length = sizes[fits], np.array([len(w) for w in self.codes], np.int64)
        listed = np.array([c for x in self.shingles for c in x], np.uint64)
        order = np.argsort(listed, kind="stable")
        self.listed, self.owner = listed[order], np.repeat(np.arange(len(kept)), [len(x) for x in self.shingles])[order]
        for k in np.unique(fits):
            size, items = int(sizes[k]), np.flatnonzero(fits == k)
            ends = [(i, at) for i in items for at in {0, len(self.codes[i]) - size}]
            prints = [BitSums(self.codes[i][at:at + size], self.common, size).windows(size) for i, at in ends]
            self.windows.append((size, np.array(ends), HammingIndex(np.concatenate(prints))))

    def whole_texts(self, words: Words) -> list[list[int]]:
        """[text, item] where the text is shorter than the item's window but may be similar."""
        n = np.diff(words.bounds)
        text, code = shingles_of(words, SHINGLE_WORDS)
        short = n[text] < self.fit.max()
        text, code = text[short], code[short]
        low = np.searchsorted(self.listed, code)
        count = np.searchsorted(self.listed, code, "right") - low
        text = np.repeat(text, count)
        item = self.owner[np.repeat(low - (np.cumsum(count) - count), count) + np.arange(len(text))]
        other = SHINGLE_WORDS - 1
        near = (n[text] < self.fit[item]) & (n[text] - other >= SIMILARITY * (self.length[item] - other))
        return np.unique(np.stack([text[near], item[near]], 1), axis=0).tolist()

    def find(self, words: Words) -> dict[tuple[int, int], tuple[float, int]]:
        """(text, item) -> (similarity, first word) of the best passage in each text."""
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for text, item in self.whole_texts(words):
            value = similarity(self.shingles[item], _shingles(words.code[words.bounds[text]:words.bounds[text + 1]]))
            if value >= SIMILARITY:
                best[text, item] = (value, 0)
        sums, seen = {}, set()
        for size, ends, index in self.windows:
            if len(words.code) < size:
                continue
            wide = size * RARE_WEIGHT >= 1 << 8
            if wide not in sums:
                sums[wide] = BitSums(words.code, self.common, size if wide else 1)
            place, member = index.search(sums[wide].windows(size))
            for at, (item, shift) in zip(place.tolist(), ends[member].tolist()):
                text = int(words.text[at])
                low, high = int(words.bounds[text]), int(words.bounds[text + 1])
                if at + size > high or (at - shift, item, text) in seen:
                    continue
                seen.add((at - shift, item, text))
                start = max(low, at - shift)
                value = similarity(self.shingles[item], _shingles(words.code[start:min(high, at - shift + len(self.codes[item]))]))
                if value >= SIMILARITY and (value, low - start) > best.get((text, item), (0.0, 0)):
                    best[text, item] = (value, low - start)
        return {k: (value, -first) for k, (value, first) in best.items()}


def leaked_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, text_hash, text_bytes, item_id, first_word, n_words, similarity) of every leak.

    One row for each document and item, with the passage most like the item. Items of fewer
    than five words, null ones too, have no shingle and are not looked for. Reads only
    doc_id and text, item_id and text.
    """
    spark = documents.sparkSession
    rows = with_text_key(documents.select(F.col("doc_id").cast("long"), "text"))
    schema = "doc_id long, text_hash long, text_bytes long, item_id long, first_word long, n_words long, similarity double"
    known = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text").distinct()
    passes = max(1, -(-known.count() // ITEMS_PER_PASS))
    found = None
    for k in range(passes):
        block = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toPandas().sort_values(["item_id", "text"])
        shared = spark.sparkContext.broadcast(Items(block["item_id"].tolist(), block["text"].tolist()))

        def search(batches, shared=shared):
            items = shared.value
            for batch in batches:
                for chunk in text_chunks(batch.column("text"), _CHUNK) if items.ids else ():
                    hits = items.find(words_of(chunk))
                    if hits:
                        rows = pa.array([chunk.first + text for text, _ in hits])
                        yield pa.RecordBatch.from_arrays(
                            [*(batch.column(c).take(rows) for c in ("doc_id", *TEXT_KEY)), pa.array([items.ids[i] for _, i in hits], pa.int64()),
                             pa.array([first for _, first in hits.values()], pa.int64()), pa.array([len(items.codes[i]) for _, i in hits], pa.int64()),
                             pa.array([value for value, _ in hits.values()])],
                            ["doc_id", *TEXT_KEY, "item_id", "first_word", "n_words", "similarity"])

        part = rows.mapInArrow(search, schema)
        found = part if found is None else found.union(part)
    return found


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document of ``documents`` that holds an item of ``benchmark``, with the passage."""
    return leaked_passages(read(spark, root, "documents", "doc_id", "text"), read(spark, root, "benchmark", "item_id", "text")).drop(*TEXT_KEY)
