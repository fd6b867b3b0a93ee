"""Language-model scores of texts by logistic mixing of bit predictors.

A text is coded bit by bit. Predictors that know the last one to five bytes each look up
how often a 1 followed in the training texts. Their predictions are combined in the
logistic domain with weights gated by how much each has seen. The weights are those that
fit all training texts best; a last table refines the result by what really happened at
similar predictions. Along each text, mixing adapts: the weights are tried with each factor
of TRUST, and after every byte Bayes' rule shifts belief to the factors that foretold it.
A text's probability under this rule is the mean of its probabilities under each factor.

A bit depends on five bytes of context, so six-byte strings carry all that is to be learned
or scored. Spark adds them up over all texts and joins every different string with the exact
counts of its five contexts; these tables grow with the corpus. Scores of frequent strings
go to every task; there are at most HELD_STRINGS of them. Other strings are joined with
their scores in Spark.

Next to it stands a unigram baseline over words. Counts of frequent words go to every task;
there are at most RARE_BELOW such words. Rare words are joined with their counts in Spark.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwork.sources.sinks import materialize
from llm.tables import in_fold, read
from llm.textarrays import LOWER, Chunk, Words, text_chunks, words_of

ORDERS = (1, 2, 3, 4, 5)
STRING = 6
GATES = 12
#: A word is rare if fewer than one training token in so many is that word.
RARE_BELOW = 200_000
#: So many of the most frequent strings are looked up without a join.
HELD_STRINGS = 1 << 19
#: A task adds up its counts of words or strings when it holds so many, and hands them on if half are left.
HELD_COUNTS = 1 << 20
#: How far a text may turn out to follow the training texts: factors on the mixed prediction.
TRUST = (0.6, 0.8, 1.0, 1.25)
_SCORES = [f"score_{k}" for k in range(len(TRUST))]
#: Rounds over all training strings that the mixing weights take at most.
ROUNDS = 10
_LEVELS, _CHUNK = 24, 1 << 21
_FEATURES = len(ORDERS) * GATES
END = np.uint64(0x454E44)


class Mixer(NamedTuple):
    weights: np.ndarray  #: by bit, order and how much the context has been seen
    refined: np.ndarray  #: by bit and level of the mixed prediction


def coded(chunk: Chunk, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The strings of STRING bytes that end at each byte of the coded texts, and the texts' bounds.

    Coded is what the baseline counts too: lower-cased words, one blank after each but the
    last, which a zero byte follows. An empty text is the zero byte alone.
    """
    n = np.diff(words.bounds)
    size = words.end - words.start + 1
    length = np.where(n > 0, 0, 1)
    np.add.at(length, words.text, size)
    bounds = np.concatenate([[0], np.cumsum(length)])
    data = np.zeros(bounds[-1], np.uint64)
    inside = np.cumsum(size) - size
    inside += bounds[words.text] - inside[np.minimum(words.bounds[words.text], max(len(size) - 1, 0))] if len(size) else 0
    source = np.repeat(words.start - inside, size) + (at := np.repeat(inside - (np.cumsum(size) - size), size) + np.arange(int(size.sum())))
    data[at] = LOWER[chunk.data[np.minimum(source, max(len(chunk.data) - 1, 0))]]
    data[inside + size - 1] = 32
    data[bounds[1:] - 1] = 0
    strings = data.copy()
    for k in range(1, STRING):
        strings[k:] |= data[:-k] << np.uint64(8 * k)
    for k in range(STRING - 1):  # the first strings of a text hold nothing of the text before
        at = bounds[:-1][length > k] + k
        strings[at] &= np.uint64((1 << 8 * (k + 1)) - 1)
    return strings, bounds


def _counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = np.sort(values)
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)
    return values[first], np.diff(np.append(first, len(values)))


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    codes, n = (np.concatenate(x) for x in zip(*parts))
    code, first = np.unique(codes, return_inverse=True)
    return code, np.bincount(first, n).astype(np.int64)


def _occurring(batches):
    """The counts of each batch, in several parts if it holds many different strings, so that memory does not follow its size."""
    def part(kind, code, n):
        return pa.RecordBatch.from_arrays([pa.array([kind] * len(code)), pa.array(code.view(np.int64)), pa.array(n)], ["kind", "code", "n"])

    for batch in batches:
        found: dict[str, list] = {"word": [], "string": []}
        for chunk in text_chunks(batch.column(0)):
            words = words_of(chunk)
            found["string"].append(_counted(coded(chunk, words)[0]))
            found["word"].append(_counted(np.append(words.code, np.full(chunk.last - chunk.first, END))))
            for kind, parts in found.items():
                if sum(len(code) for code, _ in parts) >= HELD_COUNTS:
                    parts[:] = [_merged(parts)]
                    if len(parts[0][0]) >= HELD_COUNTS // 2:
                        yield part(kind, *parts.pop())
        yield from (part(kind, *_merged(parts)) for kind, parts in found.items() if parts)


def occurrences(texts: DataFrame) -> DataFrame:
    """(kind, code, n): words, text ends and coded strings of all given texts, added up in part."""
    return texts.select("text").mapInArrow(_occurring, "kind string, code long, n long")


def _followers(batches):
    """For each string, how its context went on: as its last byte did, and otherwise from each bit on."""
    for batch in batches:
        if not batch.num_rows:
            continue
        strings = batch.column("strings").flatten()
        code, n = strings.field("code").to_numpy(), strings.field("n").to_numpy()
        alike = []
        for bits in range(9):  # strings with the same context and first bits lie side by side
            start = code >> (8 - bits)
            first = np.flatnonzero(np.diff(start, prepend=-1))
            alike.append(np.repeat(np.add.reduceat(n, first), np.diff(np.append(first, len(code)))))
        counts = np.stack([alike[8], *(x - y for x, y in zip(alike, alike[1:]))], 1).astype(np.float32)
        packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(36), len(code), [None, pa.py_buffer(counts.tobytes())])
        yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(n), packed.cast(pa.binary())], ["code", "n", "counts"])


def context_counts(strings: DataFrame) -> DataFrame:
    """(code, n, counts): every string with the exact counts of its contexts, shortest first.

    A context has at most 256 next bytes, and a string at most 256 that are one byte longer,
    so no key of these groups and joins is a large one.
    """
    known = None
    for k in ORDERS:
        ends = strings.groupBy(F.col("code").bitwiseAND(F.lit((1 << 8 * (k + 1)) - 1)).alias("code")).agg(F.sum("n").alias("n"))
        rows = ends.groupBy(F.shiftright("code", 8)).agg(F.sort_array(F.collect_list(F.struct("code", "n"))).alias("strings")) \
            .select("strings").mapInArrow(_followers, "code long, n long, counts binary")
        if known is not None:
            shorter = known.select(F.col("code").alias("end"), F.col("counts").alias("before"))
            rows = rows.join(shorter, F.col("code").bitwiseAND(F.lit((1 << 8 * k) - 1)) == F.col("end")) \
                .select("code", "n", F.concat("before", "counts").alias("counts"))
        known = materialize(rows, "context_counts")
    return known


def _predictions(counts: pa.Array, own: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """By bit, order and string: the prediction of the string's own bit, and its feature.

    ``own`` occurrences of the string are taken off the counts, so that it does not predict itself.
    """
    table = np.frombuffer(b"".join(counts.to_pylist()), np.float32).reshape(-1, len(ORDERS), 9).transpose(2, 1, 0).astype(float)
    other, same = table[1:], np.empty((8, *table.shape[1:]))
    same[7] = table[0] - own
    for bit in range(6, -1, -1):
        same[bit] = same[bit + 1] + other[bit + 1]
    gate = np.minimum(np.log2(same + other + 1), GATES - 1).astype(np.int64)
    return np.log((same + 0.05) / (other + 0.05)), gate + np.arange(len(ORDERS))[:, None] * GATES


def _mixed(weights: np.ndarray, stretch: np.ndarray, feature: np.ndarray) -> np.ndarray:
    return np.clip(sum(np.take_along_axis(weights, feature[:, k], 1) * stretch[:, k] for k in range(len(ORDERS))), -11.9, 11.9)


def _signs(code: np.ndarray) -> np.ndarray:
    """1 for each bit of a string's last byte that is set, -1 for the others."""
    return ((code >> np.arange(7, -1, -1)[:, None]) & 1) * 2 - 1


def _summed(strings: DataFrame, size: int, add) -> np.ndarray:
    """Sums over all training strings; ``add(total, code, n, stretch, feature)`` adds a batch's share."""
    def sums(batches):
        total = np.zeros(size)
        for batch in batches:
            add(total, batch.column("code").to_numpy(), batch.column("n").to_numpy(), *_predictions(batch.column("counts"), 1))
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], ["place", "value"])

    rows = strings.where("n > 0").mapInArrow(sums, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(size)
    total[rows["place"].to_numpy(np.int64)] = rows["value"]
    return total


def train_mixer(strings: DataFrame) -> Mixer:
    """Fits weights and refinement to all training strings, each as often as it occurs.

    Every round is a Newton step: tasks sum up slopes and curvatures, Spark adds them.
    """
    square, slopes = _FEATURES * _FEATURES, 8 * _FEATURES
    bits = np.arange(8)[:, None]

    def curve(weights):
        def add(total, code, n, stretch, feature):
            logit = _mixed(weights, stretch, feature)
            miss = 1 / (1 + np.exp(logit))
            total[-1] += np.sum(n * np.logaddexp(0, -logit))
            for k in range(len(ORDERS)):
                slope = n * miss * stretch[:, k]
                total[:slopes] += np.bincount((bits * _FEATURES + feature[:, k]).ravel(), slope.ravel(), slopes)
                for j in range(k + 1):  # the other half mirrors this one
                    at = bits * square + feature[:, k] * _FEATURES + feature[:, j]
                    total[slopes:-1] += np.bincount(at.ravel(), (slope * (1 - miss) * stretch[:, j]).ravel(), 8 * square)
        return add

    start = np.full((8, _FEATURES), 0.3)
    weights, best, least = start, start, np.inf
    for _ in range(ROUNDS):
        total = _summed(strings, slopes + 8 * square + 1, curve(weights))
        if total[-1] > least:  # too long a step
            weights = (weights + best) / 2
            continue
        gain, best, least = least - total[-1], weights, total[-1]
        if gain <= 1e-4 * least:
            break
        slope = total[:slopes].reshape(8, _FEATURES) - (weights - start)
        half = total[slopes:-1].reshape(8, _FEATURES, _FEATURES)
        curvature = half + np.tril(half, -1).transpose(0, 2, 1) + np.eye(_FEATURES)
        weights = weights + np.linalg.solve(curvature, slope[..., None])[..., 0]

    def happened(total, code, n, stretch, feature):
        sign = _signs(code)
        level = np.round(sign * _mixed(best, stretch, feature) + _LEVELS / 2).astype(np.int64)
        total += np.bincount((((sign > 0) * 8 + bits) * (_LEVELS + 1) + level).ravel(), np.broadcast_to(n, level.shape).ravel(), len(total))

    seen = _summed(strings, 16 * (_LEVELS + 1), happened).reshape(2, 8, _LEVELS + 1)
    expected = 1 / (1 + np.exp(_LEVELS / 2 - np.arange(_LEVELS + 1)))
    return Mixer(best, np.log((seen[1] + 20 * expected) / (seen[0] + 20 * (1 - expected))))


def string_scores(model: Mixer, code: np.ndarray, counts: pa.Array) -> np.ndarray:
    """log10 probability of the last byte of each string, given the bytes before it, by factor of TRUST."""
    sign = _signs(code)
    logit = sign * _mixed(model.weights, *_predictions(counts))
    level = logit + _LEVELS / 2
    below, bits = level.astype(np.int64), np.arange(8)[:, None]
    refined = model.refined[bits, below] * (1 - level + below) + model.refined[bits, below + 1] * (level - below)
    final = sign * (logit + refined) / 2
    return np.stack([-np.logaddexp(0, -trust * final).sum(0) for trust in TRUST]) / np.log(10)


def scored_strings(strings: DataFrame) -> DataFrame:
    """(code, n, score_0, ...) of every string, one score for each factor of TRUST, learned from those with ``n`` above 0."""
    table = context_counts(strings)
    model = train_mixer(table)

    def score(batches):
        for batch in batches:
            scores = string_scores(model, batch.column("code").to_numpy(), batch.column("counts"))
            yield pa.RecordBatch.from_arrays([batch.column("code"), batch.column("n"), *map(pa.array, scores)], ["code", "n", *_SCORES])

    return materialize(table.mapInArrow(score, ", ".join(["code long, n long", *(f"{k} double" for k in _SCORES)])), "string_scores")


def _most_frequent(strings: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """The least ``n`` above which at most HELD_STRINGS strings lie, and their sorted codes and scores."""
    sizes = strings.groupBy("n").count().toPandas().sort_values("n", ascending=False)
    beyond = sizes["n"][(sizes["count"].cumsum() > HELD_STRINGS).to_numpy(bool)]
    least = int(beyond.iloc[0]) if len(beyond) else -1
    held = strings.where(F.col("n") > least).select("code", *(F.col(k).cast("float").alias(k) for k in _SCORES)).toArrow()
    code = held["code"].to_numpy()
    order = np.argsort(code)
    return least, code[order].view(np.uint64), np.stack([held[k].to_numpy()[order] for k in _SCORES])


def _looked_up(known: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each code stands in a sorted table, and whether it is there."""
    at = np.minimum(np.searchsorted(known, codes), max(len(known) - 1, 0))
    return at, known[at] == codes if len(known) else np.zeros(len(at), bool)


def scored(documents: DataFrame, training: DataFrame, columns: list[str], others: DataFrame | None = None) -> DataFrame:
    """``columns`` of each document with its scores, learned from all of ``training``.

    n_tokens (words and one end), n_known, train_tokens, base_score, score and
    bits_per_byte. Scores are log10 probabilities. A null text is empty: its end alone is
    scored. Without training texts every prediction is even. ``others`` are the documents
    that are not in ``training``; if they are not given, all documents are read once more.
    """
    spark = documents.sparkSession
    unlearned = occurrences(documents if others is None else others).where("kind = 'string'").withColumn("n", F.lit(0).cast("long"))
    counts = materialize(occurrences(training).union(unlearned).groupBy("kind", "code").agg(F.sum("n").alias("n")), "text_counts")
    words = counts.where("kind = 'word'")
    n, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least = max(1, n // RARE_BELOW)
    often = words.where(F.col("n") > least).select("code", "n").toPandas().sort_values("code", key=lambda c: c.to_numpy(np.int64).view(np.uint64))
    strings = scored_strings(counts.where("kind = 'string'").select("code", "n"))
    floor, *held = _most_frequent(strings)
    shared = spark.sparkContext.broadcast((*held, often["code"].to_numpy(np.int64).view(np.uint64), np.log10(often["n"].to_numpy(float) + 1)))
    names = [f"own_{i}" for i in range(len(columns))]
    rows = documents.select(F.monotonically_increasing_id().alias("place"), *(F.col(c).alias(k) for c, k in zip(columns, names)), "text")

    def score(batches):
        held, scores, known, logs = shared.value
        for batch in batches:
            for chunk in text_chunks(batch.column("text"), _CHUNK):
                texts = chunk.last - chunk.first
                found = words_of(chunk)
                strings, bounds = coded(chunk, found)
                distinct, which = np.unique(strings, return_inverse=True)
                at, hit = _looked_up(held, distinct)
                total = [np.add.reduceat(np.where(hit, x[at].astype(float) if len(held) else 0.0, 0.0)[which], bounds[:-1]) for x in scores]
                joined = np.flatnonzero(~hit[which])
                to_join = pa.ListArray.from_arrays(pa.array(np.searchsorted(joined, bounds).astype(np.int32)), pa.array(strings[joined].view(np.int64)))
                at, hit = _looked_up(known, found.code)
                sums = np.bincount(found.text[hit], logs[at[hit]], texts).astype(float)
                rare = np.flatnonzero(~hit)
                ends = np.searchsorted(rare, found.bounds).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).slice(chunk.first, texts) for k in ("place", *names)), pa.array(np.diff(found.bounds) + 1),
                     pa.array(np.bincount(found.text[hit], minlength=texts)), pa.array(sums), *map(pa.array, total), pa.array(np.diff(bounds)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(found.code[rare].view(np.int64))), to_join],
                    ["place", *names, "n_tokens", "n_often", "sum_often", *_SCORES, "coded_bytes", "rare", "strings"])

    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = ", ".join([*(f"{k} {types[k]}" for k in ("place", *names)), "n_tokens long, n_often long, sum_often double", *(f"{k} double" for k in _SCORES), "coded_bytes long, rare array<long>, strings array<long>"])
    rows = materialize(rows.mapInArrow(score, schema), "text_scores")
    rare = rows.select("place", F.explode("rare").alias("code")).join(words.where(F.col("n") <= least).select("code", "n"), "code") \
        .groupBy("place").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("sum_rare"))
    joined = rows.select("place", F.explode("strings").alias("code")).join(strings.where(F.col("n") <= floor).select("code", *_SCORES), "code") \
        .groupBy("place").agg(*(F.sum(k).alias(f"joined_{k}") for k in _SCORES))
    end = training.count()  # every training text has one end
    nought = F.lit(0)
    rows = rows.join(joined, "place", "left").withColumns({k: F.col(k) + F.coalesce(f"joined_{k}", nought) for k in _SCORES})
    top = F.greatest(*_SCORES)
    rows = rows.withColumn("score", top + F.log10(sum(F.pow(F.lit(10.0), F.col(k) - top) for k in _SCORES) / len(TRUST)))
    return rows.join(rare, "place", "left").select(
        *(F.col(k).alias(c) for c, k in zip(columns, names)), "n_tokens",
        (F.col("n_often") + F.coalesce("n_rare", nought) + F.lit(int(end > 0))).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (F.col("sum_often") + F.coalesce("sum_rare", nought) + F.log10(F.lit(end + 1.0)) - F.col("n_tokens") * F.log10(F.lit(n + distinct + 1.0))).alias("base_score"),
        "score", (-F.col("score") * F.lit(float(np.log2(10))) / F.col("coded_bytes")).alias("bits_per_byte"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores every text of ``documents``, learning from six sevenths of them."""
    documents = read(spark, root, "documents", "doc_id", "text")
    held_out = in_fold(7, 2)
    return scored(documents, documents.where(~held_out), ["doc_id"], documents.where(held_out)).withColumn("held_out", held_out)
