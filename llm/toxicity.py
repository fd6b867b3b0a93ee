"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

Words enter as a learned vector of their own and the mean vector of their letter runs. In
training half of the words' own vectors are left out at a time, so that the letters learn
to recognise new forms of known insults. The network reads overlapping windows
over the whole text; a text scores as its worst window. It is trained here, in numpy, on a
bounded sample of labelled texts, where each text teaches through its worst window.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.samples import training_texts
from llm.tables import in_fold, read
from llm.textarrays import LOWER, mix, text_chunks, words_of

WINDOW, STRIDE = 64, 48
WIDTH, HIDDEN = 8, 8
WORD_SLOTS, LETTER_SLOTS = 1 << 17, 1 << 15
THRESHOLD = 0.3
#: The network is trained on at most so many texts of each label, none longer than this.
TRAINING_TEXTS, TRAINING_BYTES = 1200, 20_000
EPOCHS, BATCH, RATE = 8, 32, 0.01

_APART = np.ones(256, bool)
_APART[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


class Inputs(NamedTuple):
    """Distinct words of some texts, and windows of places in the word sequence."""

    word: np.ndarray     #: word slot of each distinct word
    letters: np.ndarray  #: slots of letter runs, word after word
    bounds: np.ndarray   #: first run of each distinct word
    which: np.ndarray    #: distinct word at each place
    start: np.ndarray    #: first place of each window
    size: np.ndarray     #: words in each window
    text: np.ndarray     #: text of each window


def read_words(chunk) -> Inputs:
    words = words_of(chunk, _APART)
    _, first, which = np.unique(words.code, return_index=True, return_inverse=True)
    start, size = words.start[first], (words.end - words.start)[first]
    # runs of three and of five bytes from each place of a word, with a mark on either side
    data = np.concatenate([[0], LOWER[chunk.data], np.zeros(4, np.uint8)]).astype(np.uint64) + np.uint64(1)
    bounds = np.cumsum(size) - size
    inner, length = np.arange(int(size.sum())) - np.repeat(bounds, size), np.repeat(size, size)
    at, code, letters = np.repeat(start, size) + inner, np.zeros(len(inner), np.uint64), []
    for k in range(5):
        place = inner + k - 1
        code = code << np.uint64(9) | np.where((place >= 0) & (place < length), data[at + k], 0)
        if k in (2, 4):
            letters.append(mix(code) % np.uint64(LETTER_SLOTS))
    letters, bounds = np.stack(letters, 1).ravel(), 2 * bounds
    n = np.diff(words.bounds)
    windows = np.where(n > 0, 1 + np.maximum(0, -(-(n - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(n)), windows)
    begin = words.bounds[text] + STRIDE * (np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows))
    return Inputs((words.code[first] % np.uint64(WORD_SLOTS)).astype(np.int64), letters.astype(np.int64), bounds, which, begin,
                  np.minimum(WINDOW, words.bounds[text + 1] - begin), text)


def new_network(seed: int = 5) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
    gates = {f"{k}{d}": v for d in "fb" for k, v in (("in_", draw(2 * WIDTH, 3 * HIDDEN)), ("back_", draw(HIDDEN, 3 * HIDDEN)), ("bias_", np.zeros(3 * HIDDEN, np.float32)))}
    return {"word": draw(WORD_SLOTS, WIDTH) * 0.1, "letters": draw(LETTER_SLOTS, WIDTH), **gates,
            "attend": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "offset": np.full(1, -1, np.float32)}


def _vectors(net: dict, x: Inputs) -> np.ndarray:
    """The input vector of each distinct word."""
    if not len(x.word):
        return np.zeros((0, 2 * WIDTH), np.float32)
    n = np.diff(np.append(x.bounds, len(x.letters)))[:, None]
    return np.hstack([net["word"][x.word], np.add.reduceat(net["letters"][x.letters], x.bounds) / n]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _recur(gates: np.ndarray, back: np.ndarray, size: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States of a gated recurrent layer; windows are sorted by falling size, ended ones are left out."""
    steps, n = gates.shape[:2]
    states = np.zeros((steps, n, HIDDEN), np.float32)
    h = np.zeros((n, HIDDEN), np.float32)
    for t in range(steps):
        live = int(np.searchsorted(-size, -t, "left"))
        h = h[:live]
        rec = h @ back
        zr = _sigmoid(gates[t, :live, :2 * HIDDEN] + rec[:, :2 * HIDDEN])
        z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
        new = np.tanh(gates[t, :live, 2 * HIDDEN:] + r * rec[:, 2 * HIDDEN:])
        if trace is not None:
            trace.append((h, z, r, new, rec[:, 2 * HIDDEN:]))
        h = new + z * (h - new)
        states[t, :live] = h
    return states


def _forward(net: dict, vectors: np.ndarray, places: np.ndarray, size: np.ndarray, trace: dict | None = None) -> np.ndarray:
    """Logits of windows, sorted by falling size; ``places`` (step, window) names their distinct words."""
    steps = np.arange(len(places))[:, None]
    valid = steps < size
    mirror = np.where(valid, size - 1 - steps, steps)
    column = np.arange(len(size))
    sides = []
    for side, order in (("f", places), ("b", places[mirror, column])):
        kept = None if trace is None else trace.setdefault(side, [])
        gates = (vectors @ net[f"in_{side}"] + net[f"bias_{side}"])[order]
        sides.append(_recur(gates, net[f"back_{side}"], size, kept))
    states = np.concatenate([sides[0], sides[1][mirror, column]], axis=2)
    weight = np.where(valid, states @ net["attend"], -np.inf)
    weight = np.exp(weight - weight.max(0))
    weight /= weight.sum(0)
    pooled = np.einsum("tn,tnk->nk", weight, states)
    if trace is not None:
        trace.update(states=states, weight=weight, pooled=pooled, mirror=mirror)
    return pooled @ net["out"] + net["offset"]


def _places(x: Inputs, windows: np.ndarray) -> np.ndarray:
    steps = np.arange(int(x.size[windows].max()))[:, None]
    return x.which[np.minimum(x.start[windows] + steps, len(x.which) - 1)]


def window_logits(net: dict, x: Inputs) -> np.ndarray:
    out = np.zeros(len(x.size), np.float32)
    order = np.argsort(-x.size, kind="stable")
    vectors = _vectors(net, x)
    for at in range(0, len(order), 2048):
        part = order[at:at + 2048]
        out[part] = _forward(net, vectors, _places(x, part), x.size[part])
    return out


def _gradients(net: dict, x: Inputs, windows: np.ndarray, label: np.ndarray, seen: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss over some windows, by backpropagation through time.

    ``seen`` (0 or 1) says which distinct words show their own vector.
    """
    vectors, places, size = _vectors(net, x), _places(x, windows), x.size[windows]
    vectors[:, :WIDTH] *= seen[:, None]
    trace: dict = {}
    error = (_sigmoid(_forward(net, vectors, places, size, trace)) - label) / len(label)
    states, weight, column = trace["states"], trace["weight"], np.arange(len(size))
    grads = {"out": trace["pooled"].T @ error, "offset": error.sum(keepdims=True)}
    d_pooled = error[:, None] * net["out"]
    d_weight = np.einsum("tnk,nk->tn", states, d_pooled)
    d_score = weight * (d_weight - (weight * d_weight).sum(0))
    grads["attend"] = np.einsum("tn,tnk->k", d_score, states)
    d_states = weight[..., None] * d_pooled + d_score[..., None] * net["attend"]
    d_vectors = np.zeros_like(vectors)
    for side, d_side, order in (("f", d_states[..., :HIDDEN], places), ("b", d_states[trace["mirror"], column, HIDDEN:], places[trace["mirror"], column])):
        back, d_back = net[f"back_{side}"], np.zeros_like(net[f"back_{side}"])
        d_gates, d_h = np.zeros((*places.shape, 3 * HIDDEN), np.float32), np.zeros((0, HIDDEN), np.float32)
        for t in range(len(places) - 1, -1, -1):
            h, z, r, new, rec = trace[side][t]
            g = d_side[t, :len(h)].copy()
            g[:len(d_h)] += d_h
            d_new = g * (1 - z) * (1 - new * new)
            d_rec = np.hstack([g * (h - new) * z * (1 - z), d_new * rec * r * (1 - r), d_new * r])
            d_gates[t, :len(h)] = np.hstack([d_rec[:, :2 * HIDDEN], d_new])
            d_back += h.T @ d_rec
            d_h = g * z + d_rec @ back.T
        flat = d_gates.reshape(-1, 3 * HIDDEN)
        grads |= {f"back_{side}": d_back, f"bias_{side}": flat.sum(0), f"in_{side}": vectors[order.ravel()].T @ flat}
        np.add.at(d_vectors, order.ravel(), flat @ net[f"in_{side}"].T)
    grads["word"], grads["letters"] = np.zeros_like(net["word"]), np.zeros_like(net["letters"])
    n = np.diff(np.append(x.bounds, len(x.letters)))
    np.add.at(grads["word"], x.word, d_vectors[:, :WIDTH] * seen[:, None])
    np.add.at(grads["letters"], x.letters, np.repeat(d_vectors[:, WIDTH:] / n[:, None], n, axis=0))
    return grads


def train(texts: list[str], toxic: np.ndarray, epochs: int = EPOCHS) -> dict[str, np.ndarray]:
    """A network fitted to whole texts and their 0/1 labels."""
    net = new_network()
    mean, square = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    batches = [(next(text_chunks(pa.array(texts[i:i + BATCH], pa.string()), 1 << 40)), toxic[i:i + BATCH].astype(np.float32))
               for i in range(0, len(texts), BATCH)]
    inputs, step = [(read_words(chunk), label) for chunk, label in batches], 0
    for epoch in range(epochs):
        rng = np.random.default_rng(epoch)
        for at in rng.permutation(len(inputs)):
            x, label = inputs[at]
            if not len(x.size):
                continue
            logits = window_logits(net, x)
            order = np.lexsort((-logits, x.text))  # the worst window of each text comes first
            worst = order[np.unique(x.text[order], return_index=True)[1]]
            worst = worst[np.argsort(-x.size[worst], kind="stable")]
            step += 1
            seen = rng.integers(0, 2, len(x.word)).astype(np.float32)
            for k, g in _gradients(net, x, worst, label[x.text[worst]], seen).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                net[k] -= RATE * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)
    return net


def training_sample(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """About TRAINING_TEXTS different (label, text) rows of each label.

    Only hashes of the texts meet the labels, by doc_id.
    """
    short = documents.where(F.octet_length("text") <= TRAINING_BYTES)
    keys = short.select("doc_id", F.xxhash64("text").alias("text_hash")) \
        .join(labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").alias("label")), "doc_id").select("label", "text_hash")
    return training_texts(short, keys, F.lit(TRAINING_TEXTS) / F.col("own"))


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> dict[str, np.ndarray] | None:
    """Trains on a bounded sample of ``documents(doc_id, text)`` by ``labels(doc_id, toxic)``; None if only one label has a text."""
    sample = training_sample(documents, labels).toPandas().sort_values(["text", "label"]).sample(frac=1, random_state=1)
    return train(sample["text"].tolist(), sample["label"].to_numpy()) if sample["label"].nunique() == 2 else None


def scored(documents: DataFrame, net: dict[str, np.ndarray] | None) -> DataFrame:
    """doc_id with score (0 to 1) and predicted (1 from THRESHOLD on).

    A text without words, a null one too, scores 0; so does every text without a network.
    """
    shared = documents.sparkSession.sparkContext.broadcast(net)

    def score(batches):
        for batch in batches:
            out = np.zeros(len(batch))
            for chunk in text_chunks(batch.column("text")) if shared.value else ():
                x = read_words(chunk)
                np.maximum.at(out, x.text + chunk.first, _sigmoid(window_logits(shared.value, x)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out), pa.array((out >= THRESHOLD).astype(np.int32))], ["doc_id", "score", "predicted"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double, predicted int")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Scores every text of ``documents``, learning from the labels of three quarters of them."""
    held_out = in_fold(4, 2)
    documents = read(spark, root, "documents", "doc_id", "text")
    labels = read(spark, root, "labels", "doc_id", "toxic")
    net = fit_toxicity(documents.where(~held_out), labels)
    return scored(documents, net).withColumn("held_out", held_out)
