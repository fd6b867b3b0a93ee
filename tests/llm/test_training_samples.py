"""Training samples stay bounded, and rows held out for testing never teach a model."""

from __future__ import annotations

import random
import zlib

import pytest

from llm import language_id, toxicity
from text_rows import sentence


def test_copies_are_drawn_once(spark):
    rows = [("same words", 1)] * 900 + [("same words", 0)] * 300 + [(f"text {i}", i % 2) for i in range(50)]
    table = spark.createDataFrame([(i, text, toxic, "xx" if toxic else "yy") for i, (text, toxic) in enumerate(rows)],
                                  "doc_id long, text string, toxic int, lang string")
    want = sorted((label, text) for text, label in set(rows))
    assert sorted(map(tuple, toxicity.training_sample(table, table).collect())) == want
    assert sorted((int(r.label == "xx"), r.text) for r in language_id.training_sample(table).collect()) == want


def test_large_tables_give_small_samples(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TRAINING_TEXTS", 100)
    monkeypatch.setattr(language_id, "TRAINING_TEXTS", 200)
    table = spark.range(20_000).selectExpr("id AS doc_id", "concat('text ', id) AS text", "int(id % 10 = 0) AS toxic",
                                           "if(id % 1000 = 0, 'rare', 'xx') AS lang")
    drawn = toxicity.training_sample(table, table).groupBy("label").count().collect()
    assert all(60 < r["count"] < 140 for r in drawn) and len(drawn) == 2
    drawn = {r.label: r["count"] for r in language_id.training_sample(table).groupBy("label").count().collect()}
    assert drawn["rare"] == 20 and 140 < drawn["xx"] < 260


@pytest.mark.parametrize("divisor, remainder, query, answer", [(5, 0, language_id.document_languages, "lang_pred"), (4, 2, toxicity.document_toxicity, "score")])
def test_held_out_rows_teach_nothing(spark, tmp_path, divisor, remainder, query, answer):
    rng, found = random.Random(4), []
    texts = [sentence(rng, 30) for _ in range(160)]
    held_out = [zlib.crc32(str(i).encode()) % divisor == remainder for i in range(160)]
    for changed in (False, True):
        rows = [(i, text, int(i % 2 == (changed and out)), f"l{i % 2 == (changed and out)}") for i, (text, out) in enumerate(zip(texts, held_out))]
        table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, lang string")
        root = str(tmp_path / str(changed))
        for name in ("documents", "labels"):
            table.write.parquet(f"{root}/{name}.parquet")
        result = query(spark, root).orderBy("doc_id").collect()
        assert [r.held_out for r in result] == held_out
        found.append([r[answer] for r in result])
    assert found[0] == found[1]
