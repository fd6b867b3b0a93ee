"""The pipeline's stages on small tables with planted cases."""

from __future__ import annotations

import os
import random

from text_rows import documents, odd_texts, sentence

import corpus_pipeline
from clickwork.session import checkpoint_root, scratch_path


def test_stages_keep_columns_and_take_effect(spark):
    rng = random.Random(21)
    clean = [sentence(rng, 70) for _ in range(40)]
    item = sentence(rng, 30)
    texts = [*odd_texts(rng), *clean, f"{sentence(rng, 40)} {item} {sentence(rng, 40)}"]
    folder = scratch_path(spark, "pipeline_test")
    documents(spark, texts, langs=["xx"] * len(texts)).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    schema, left = docs.schema.simpleString(), []
    for name, stage in corpus_pipeline.STAGES:
        path = scratch_path(spark, "stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.schema.simpleString() == schema, name
        left.append({r.text for r in docs.select("text").collect()})
    assert None not in left[0] and "" not in left[0]
    assert sum(t.lower() == texts[6] for t in left[1]) + (texts[8] in left[1]) == 1
    assert texts[-1] in left[2] and texts[-1] not in left[3]
    assert all(set(clean) <= kept for kept in left[:4])


def test_null_and_shared_ids_lose_no_document(spark):
    rng = random.Random(22)
    texts = [sentence(rng, 40) for _ in range(6)]
    docs = documents(spark, [*texts, texts[0], texts[3]], ids=[None, None, None, 7, 7, 8, None, 9])
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted(r.text for r in kept) == sorted(texts)


def test_stages_leave_no_steps_behind(spark):
    rng = random.Random(23)
    texts = [sentence(rng, 60) for _ in range(12)]
    docs = documents(spark, [*texts, texts[0]])
    for stage, left in ((corpus_pipeline.one_of_each_group, "first_of_groups"), (corpus_pipeline.mixed_to_targets, "copies")):
        before = set(os.listdir(checkpoint_root(spark).removeprefix("file:")))
        result = stage(spark, docs, "")
        written = set(os.listdir(checkpoint_root(spark).removeprefix("file:"))) - before
        assert [name.rsplit("-", 1)[0] for name in written] == [left]
        assert result.count() > 0
