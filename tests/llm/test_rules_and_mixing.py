"""Quality rules, URL filters and the source mix against plain readings of their rules."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from text_rows import documents, odd_texts, sentence, words

from llm.quality_rules import judged_documents
from llm.source_mixing import mixed_documents
from llm.url_filter import judged_urls


def _measures(text):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(found[i:i + 8]) for i in range(len(found) - 7)]
    n, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if n[w] > 1:
            covered.update(range(i, i + 8))
    failed = len(found) < 20 or 100 * len(covered) > 30 * len(found)
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def test_measures_match_plain_python(spark):
    texts = [*odd_texts(random.Random(5)), "# | <b> 50% &amp;\x0b\x85 x 😀😀 $", "a b c d e f g h a b c d e f g h i"]
    got = {r.doc_id: r for r in judged_documents(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == _measures(text)
        assert not (r.base_failed and r.kept)


def test_a_bad_host_loses_its_good_documents(spark):
    rng = random.Random(6)
    good = lambda: sentence(rng, 60)
    texts = ["short"] * 90 + [good() for _ in range(10)] + [good() for _ in range(300)] + ["short", good()]
    sources = ["spam"] * 100 + [f"fine{i % 3}" for i in range(300)] + ["tiny", None]
    rows = judged_documents(documents(spark, texts, sources=sources)).collect()
    assert not any(r.kept for r in rows if r.source == "spam")
    assert all(r.kept for r in rows if r.source != "spam" and not r.base_failed)
    assert judged_documents(documents(spark, ["x"]).where("false")).count() == 0


def test_url_rules(spark):
    urls = {"http://a.example.NET/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"), "https://x.net/": ("x.net", "/", "net/", "block"),
            "http://example.com/de/?q=1": ("example.com", "/de/", "example.com/de/", "block"), "http://notexample.com/de/": ("notexample.com", "/de/", None, None),
            "ftp://w.org/fr/a#b": ("w.org", "/fr/a", "org/fr/", "allow"), "http://x.net?a=/": ("x.net", "", None, None),
            "no scheme": ("", "", None, None), None: ("", "", None, None), "": ("", "", None, None), "http://" + "a" * 5000: ("a" * 5000, "", None, None)}
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: r for r in judged_urls(pages).collect()}
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if verdict else got[i].verdict in ("allow", "block")
    assert judged_urls(pages.where("false")).count() == 0


def test_large_documents_of_one_size_mix_alike_in_any_layout(spark):
    rng = random.Random(8)
    table = documents(spark, [sentence(rng, 500) for _ in range(40)] + [sentence(rng, 5) for _ in range(20)], sources=["a", "b", "b"] * 20)
    mixes = [sorted(map(str, mixed_documents(table.repartition(n, "rank", "text").sortWithinPartitions(*order)).collect()))
             for n, order in [(1, ["doc_id"]), (1, ["text"]), (7, ["size"])]]
    assert mixes[0] == mixes[1] == mixes[2]


def test_mix_meets_its_targets(spark):
    rng = random.Random(7)
    texts = [sentence(rng, rng.choice([3, 30, 90, 200])) for _ in range(900)] + [sentence(rng, 3000), None, ""]
    sources = [["big", "mid", "low", None][min(3, int(rng.expovariate(1)))] for _ in range(903)]
    table = documents(spark, texts, sources=sources)
    rows = mixed_documents(table).collect()
    size = defaultdict(int)
    for text, source in zip(texts, sources):
        size[source] += len(words(text))
    order = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, left = {}, set(size)
    while True:  # share out, settle the sources that are full, share out the rest
        level = (sum(size.values()) - sum(target.values())) / sum(weight[s] for s in left)
        full = {s for s in left if weight[s] * level > 3 * size[s]}
        if not full:
            break
        target |= {s: 3 * size[s] for s in full}
        left -= full
    target |= {s: weight[s] * level for s in left}
    taken = defaultdict(int)
    for r in rows:
        source = sources[r.doc_id]
        assert r.size == len(words(texts[r.doc_id])) and r.source_size == size[source] and abs(r.target - target[source]) < 1e-3
        assert 0 <= r.taken <= 3 * r.size
        taken[source] += r.taken
    assert all(abs(taken[s] - target[s]) < 0.03 * target[s] + 30 for s in size)
    assert sorted(map(str, rows)) == sorted(map(str, mixed_documents(table.repartition(5)).collect()))
    assert mixed_documents(table.where("false")).count() == 0
