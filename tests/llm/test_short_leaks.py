"""Decontamination of texts that are shorter than the items they were taken from."""

from __future__ import annotations

import random

from text_rows import documents, sentence

from llm.decontamination import leaked_passages


def test_items_with_words_left_out(spark):
    rng = random.Random(23)
    items = [sentence(rng, n) for n in (16, 37, 44, 150)]
    cut = [x.split(" ") for x in items]
    texts = [" ".join(w[:-1]) for w in cut] + [" ".join(w[1:]) for w in cut] + [" ".join(w[:9] + w[10:]) for w in cut[1:]] + [" ".join(w[:len(w) // 2]) for w in cut]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = leaked_passages(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i % 4) for i in range(8)] + [(8, 1), (9, 2), (10, 3)]
    assert all(r.similarity >= 0.75 and r.first_word == 0 for r in found)
