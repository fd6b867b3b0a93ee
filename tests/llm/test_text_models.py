"""Language ID, toxicity, language-model scores, token counts and decontamination."""

from __future__ import annotations

import base64
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from text_rows import documents, odd_texts, sentence, words

from llm import decontamination, language_id, lm_scoring, token_counts, toxicity
from llm.textarrays import text_chunks


def _invented(letters: str, rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(n))


def test_languages(spark):
    rng = random.Random(11)
    spelled = {"xx": "aeioklmn", "yy": "aeurstzß", "zz": "oiçébdfg"}
    langs = [rng.choice(list(spelled)) for _ in range(300)]
    texts = [_invented(spelled[x], rng, 40) for x in langs]
    model = language_id.fit_languages(documents(spark, texts[:200], langs=langs[:200]))
    odd = [None, "", "123 !!", "a"]
    rows = language_id.identified(documents(spark, texts[200:] + odd + ["жшщ юяы " * 9]), model, ["doc_id", "tokens"]).collect()
    got = {r.doc_id: r for r in rows}
    assert np.mean([got[i].lang_pred == x for i, x in enumerate(langs[200:])]) > 0.97
    assert [got[100 + i].lang_pred for i in range(3)] == ["und"] * 3 and got[103].lang_pred in spelled
    assert got[104].rejected and not any(got[i].rejected for i in range(100))
    assert all(0 <= r.score <= 1 for r in rows)
    nothing = language_id.fit_languages(documents(spark, ["x"]))
    assert nothing is None and language_id.identified(documents(spark, ["x"]), None, ["doc_id"]).first().lang_pred == "und"


def test_toxicity_on_unseen_texts(spark):
    rng = random.Random(12)
    label = [i % 4 == 0 for i in range(480)]
    # the insults are stand-ins made up for the test
    texts = [" ".join([sentence(rng, rng.randint(5, 150)), *(["zonkish" + rng.choice(["", "er", "est"])] if bad else []), sentence(rng, 20)]) for bad in label]
    net = toxicity.train(texts[:400], np.array(label[:400], int), epochs=6)
    rows = toxicity.scored(documents(spark, texts[400:] + [None, ""]), net).orderBy("doc_id").collect()
    assert np.mean([r.predicted == bad for r, bad in zip(rows, label[400:])]) > 0.9
    assert [r.score for r in rows[-2:]] == [0, 0]
    assert toxicity.fit_toxicity(documents(spark, ["a"]), spark.createDataFrame([(0, 0)], "doc_id long, toxic int")) is None


def test_toxicity_gradients():
    import pyarrow as pa
    from llm.textarrays import text_chunks
    rng = random.Random(13)
    x = toxicity.read_words(next(text_chunks(pa.array([sentence(rng, n) for n in (70, 9, 1)]))))
    net = {k: v.astype(np.float64) for k, v in toxicity.new_network().items()}
    windows = np.argsort(-x.size, kind="stable")
    label, seen = np.array([1.0, 0, 1, 0])[:len(windows)], np.ones(len(x.word))

    def loss():
        logit = toxicity.window_logits(net, x)[windows].astype(float)
        return float(np.mean(np.logaddexp(0, logit) - label * logit))

    found = toxicity._gradients(net, x, windows, label, seen)
    for name in ("attend", "out", "back_f", "back_b", "in_f", "bias_b"):
        at = np.unravel_index(np.argmax(np.abs(found[name])), found[name].shape)
        kept = net[name][at]
        net[name][at] = kept + 1e-2
        up = loss()
        net[name][at] = kept - 1e-2
        assert (up - loss()) / 2e-2 == pytest.approx(found[name][at], rel=0.05, abs=1e-4)
        net[name][at] = kept


def test_scores(spark):
    rng = random.Random(14)
    vocabulary = sentence(rng, 300).split(" ")
    write = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    training, texts = [write(80) for _ in range(200)] + [None], [write(50), "Zq xv " * 20, None, "", vocabulary[0].upper()]
    rows = lm_scoring.scored(documents(spark, texts), documents(spark, training), ["doc_id"]).orderBy("doc_id").collect()
    seen = Counter(w for t in training for w in [*words(t), None])
    total, distinct = sum(seen.values()), len(seen)
    for r, text in zip(rows, texts):
        tokens = [*words(text), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(seen[w] > 0 for w in tokens), total)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (total + distinct + 1)) for w in tokens))
        assert r.score < 0
    assert rows[0].bits_per_byte < 2.5 < 5 < rows[1].bits_per_byte
    nothing = lm_scoring.scored(documents(spark, ["a b"]), documents(spark, ["x"]).where("false"), ["doc_id"]).first()
    assert nothing.n_known == 0 and nothing.base_score == 0 and nothing.score < 0


def _counted_strings(spark, n: dict[int, int]):
    return spark.createDataFrame(list(n.items()), "code long, n long")


def test_counts_are_handed_on_while_a_batch_is_read(monkeypatch):
    rng = random.Random(31)
    texts = [" ".join(sentence(rng, 70) for _ in range(400)) for _ in range(60)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    whole = pa.Table.from_batches(lm_scoring._occurring([batch])).to_pylist()
    monkeypatch.setattr(lm_scoring, "HELD_COUNTS", 1)
    parts = list(lm_scoring._occurring([batch]))
    chunks = len(list(text_chunks(batch.column(0))))
    assert chunks > 1 and len(parts) == 2 * chunks
    added = Counter()
    for row in pa.Table.from_batches(parts).to_pylist():
        added[row["kind"], row["code"]] += row["n"]
    assert added == {(row["kind"], row["code"]): row["n"] for row in whole}


def test_next_byte_probabilities_add_up(spark):
    rng = np.random.default_rng(15)
    n = {0x6162636465 << 8 | i: int(rng.integers(0, 9)) for i in range(256)}
    table = lm_scoring.context_counts(_counted_strings(spark, n)).toArrow().combine_chunks()
    model = lm_scoring.Mixer(rng.random((8, 60)), rng.standard_normal((8, 25)))
    scores = lm_scoring.string_scores(model, table["code"].to_numpy(), table["counts"])
    assert scores.shape[1] == 256 and np.sum(10 ** scores, 1) == pytest.approx(1, abs=1e-6)


def test_context_counts_are_exact(spark):
    rng = np.random.default_rng(18)
    codes = [sum(int(b) << 8 * i for i, b in enumerate(rng.choice([0, 97, 98, 226], 6))) for _ in range(3000)]
    n = {code: int(rng.integers(0, 1000)) for code in codes}
    rows = {r.code: r for r in lm_scoring.context_counts(_counted_strings(spark, n)).collect()}
    assert {code: r.n for code, r in rows.items()} == n
    for code in codes[:40]:
        want = []
        for k in lm_scoring.ORDERS:
            alike = lambda bits: sum(m for c, m in n.items() if (c ^ code) % (1 << 8 * (k + 1)) >> (8 - bits) == 0)
            want += [alike(8), *(alike(b) - alike(b + 1) for b in range(8))]
        assert np.frombuffer(rows[code].counts, np.float32).tolist() == want


def test_joined_strings_score_like_held_ones(spark, monkeypatch):
    rng = random.Random(19)
    texts = documents(spark, [sentence(rng, 60) for _ in range(30)] + [None, "a"])
    score = lambda: [r.score for r in lm_scoring.scored(texts, texts.where("doc_id < 20"), ["doc_id"]).orderBy("doc_id").collect()]
    held = score()
    for most in (500, 0):
        monkeypatch.setattr(lm_scoring, "HELD_STRINGS", most)
        assert score() == pytest.approx(held)


def test_mixing_adapts_along_a_text(spark):
    rng = random.Random(20)
    learned = [sentence(rng, 60) for _ in range(30)]
    training = documents(spark, learned)
    texts = documents(spark, [f"{learned[0][:12].strip()} " * n for n in (2, 3, 4)])
    two, three, four = (r.score for r in lm_scoring.scored(texts, training, ["doc_id"]).orderBy("doc_id").collect())
    assert four - three > three - two + 1e-4  # the same words again cost less


def _ranks() -> bytes:
    """A vocabulary of all bytes and a few merges, made up for the test."""
    tokens = [bytes([i]) for i in range(256)] + [b"ab", b"\n\n", b" a", b"abab"]
    return b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens))


def test_tokens_by_line(spark):
    texts = [None, "", "abab ab\n\nabc", "é\nx", "\n" * 5, "ab" * 3000]
    rows = token_counts.section_tokens(documents(spark, texts), _ranks()).orderBy("doc_id", "section").collect()
    encoder, _ = token_counts.tokenizer(_ranks())
    for i, text in enumerate(texts):
        mine = [r for r in rows if r.doc_id == i]
        assert sum(r.n_tokens for r in mine) == len(encoder.encode_ordinary(text or ""))
        assert sum(r.n_bytes for r in mine) == len((text or "").encode())
    ends, bounds = np.array([2, 7, 9]), np.array([0, 3, 8])
    assert token_counts.allocated(ends, bounds, "start").tolist() == [2, 1, 0]
    assert token_counts.allocated(ends, bounds, "most").tolist() == [1, 2, 0]


def test_hamming_index_finds_all_within_the_radius():
    rng = np.random.default_rng(16)
    prints = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, k, replace=False)) for k in rng.integers(0, 16, 4000)], np.uint64)
    queries = prints[rng.integers(0, 40, 4000)] ^ flips
    query, member = decontamination.HammingIndex(prints).search(queries)
    near = np.bitwise_count(queries[:, None] ^ prints) <= decontamination.RADIUS
    assert set(zip(query.tolist(), member.tolist())) == set(zip(*map(np.ndarray.tolist, np.nonzero(near))))


def test_leaks(spark):
    rng = random.Random(17)
    items = [sentence(rng, n) for n in (7, 15, 40, 60, 150)] + ["too short", None, ""]
    changed = items[3].split(" ")
    changed[20] = "other"
    texts = [*odd_texts(rng), *(f"{sentence(rng, 33)} {x}\n{sentence(rng, 21)}" for x in items[:5]), "".join(c.upper() if c.isascii() else c for c in items[2]), " ".join(changed), items[4][:400]]
    benchmark = spark.createDataFrame([(i, x, 1) for i, x in enumerate(items)], "item_id long, text string, doc_id int")
    found = decontamination.leaked_passages(documents(spark, texts), benchmark).collect()
    n = len(odd_texts(rng))
    assert sorted((r.doc_id, r.item_id) for r in found) == [(n + i, i) for i in range(5)] + [(n + 5, 2), (n + 6, 3)]
    assert all(r.first_word == (33 if r.doc_id < n + 5 else 0) for r in found)
    assert decontamination.leaked_passages(documents(spark, texts), benchmark.where("false")).count() == 0
