"""The Jaccard join and repeated strings against brute force."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from text_rows import documents, odd_texts, sentence, words

from llm import jaccard_join
from llm.jaccard_join import _least_difference, _sketches, near_duplicates
from llm.repeated_strings import LENGTH, without_repeats


def _components(texts, ids):
    sets = [frozenset(tuple(w[i:i + 5]) for i in range(len(w) - 4)) or (frozenset([tuple(w)]) if w else frozenset()) for w in map(words, texts)]
    root = list(range(len(sets)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, k in enumerate(ids):
        if k is not None:
            least[find(i)] = min(k, least.get(find(i), k))
    return sorted(((str(k), len(sets[i]), str(least.get(find(i)))) for i, k in enumerate(ids)))


def test_components_match_all_pairs(spark):
    rng = random.Random(1)
    texts = odd_texts(rng)
    chain = sentence(rng, 60).split(" ")
    for i in range(8):  # each text links to the next, the ends do not link
        chain = chain[4:] + sentence(rng, 4).split(" ")
        texts.append(" ".join(chain))
    ids = [None if i == 4 else i // 2 * 2 + (i > 9) * (i % 2) for i in range(len(texts))]
    got = near_duplicates(documents(spark, texts, ids=ids)).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == _components(texts, ids)


def test_edge_of_a_large_group_is_not_compared_pair_by_pair(spark):
    rng = random.Random(4)
    centre = frozenset(range(140))
    links = lambda a, b: 100 * len(a & b) >= 75 * len(a | b)

    def changed(tokens, n):
        return (tokens - set(rng.sample(sorted(tokens), n))) | {rng.randrange(1000, 10**9) for _ in range(n)}

    members = [changed(centre, rng.randint(1, 15)) for _ in range(150)]
    asking = [x for x in (changed(rng.choice([centre, *members]), rng.randint(12, 30)) for _ in range(250)) if not links(x, centre)]
    sets = [*asking, *members]
    rows = [(1, i, i < len(asking), len(x), len(centre), sorted(x ^ centre)) for i, x in enumerate(sets)]
    apart = spark.createDataFrame(rows, "root long, set_id long, asks boolean, size long, centre_size long, tokens array<long>")
    found = {(r.a, r.b) for r in jaccard_join._differing_alike(apart).collect()}
    linked = {(i, j) for i in range(len(asking)) for j in range(len(asking), len(sets)) if links(sets[i], sets[j])}
    assert linked and linked <= found
    assert len(found) < len(linked) + len(asking) * len(members) / 20


def test_counting_tokens_takes_bounded_memory():
    rng = np.random.default_rng(5)
    vocabulary = np.array([f"w{i}" for i in range(5000)])
    texts = [" ".join(vocabulary[rng.integers(0, 5000, 300)]) for _ in range(3000)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    tracemalloc.start()
    rows = sum(len(found) for found in jaccard_join._count_repeated(batch for _ in range(10)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows > 800_000
    assert peak < 150e6


def test_no_documents(spark):
    empty = documents(spark, ["x"]).where("false")
    assert near_duplicates(empty).count() == 0
    assert without_repeats(empty, ["doc_id"]).count() == 0


def test_sketches_bound_the_difference():
    rng = np.random.default_rng(2)
    for n, m, both in ((300, 320, 250), (40, 90, 10), (1000, 400, 399)):
        pool = rng.integers(0, 1 << 63, n + m - both, dtype=np.uint64)
        a, b = pool[:n], pool[n - both:]
        one = lambda x: _sketches(x, np.zeros(len(x), np.int64), np.array([len(x)]))[0]
        assert _least_difference(one(a), one(b)) <= n + m - 2 * both
        assert _least_difference(one(a), one(a)) == 0


def test_repeated_strings_match_brute_force(spark):
    rng = random.Random(3)
    texts = odd_texts(rng)
    block = sentence(rng, 400)
    texts += [block[:LENGTH - 1], block[1:LENGTH + 1] + "x", "y" + block[:LENGTH + 300], block[200:200 + LENGTH], "z" * 399, "q" * 401]
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    want = []
    for k, d in enumerate(data):
        gone = bytearray(len(d))
        for i in range(len(d) - LENGTH + 1):
            if seen[d[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = b"\1" * LENGTH
        rest = bytes(c for c, g in zip(d, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        want.append((k, len(d), sum(gone), runs, hashlib.sha256(rest).hexdigest()))
    got = without_repeats(documents(spark, texts), ["doc_id", "size", "tokens"]).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got) == want
