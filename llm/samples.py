"""Bounded training samples of texts, drawn from hashes: only the texts that are drawn move."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwork.sources.sinks import materialize


def drawn_by_hash(text_hash: Column, share: Column) -> Column:
    """True for about ``share`` (0 to 1) of all 64-bit hashes, and always for the same ones."""
    return text_hash.cast("double") / 2.0 ** 64 + 0.5 < share


def training_texts(texts: DataFrame, keys: DataFrame, share: Column) -> DataFrame:
    """(label, text): different texts drawn for each label; copies count once.

    ``keys(label, text_hash)`` says which texts have which labels, ``texts(text)`` holds them.
    ``share`` is the part to draw of a label, by ``own`` (its number of different texts) and
    ``total`` (that of all labels). The drawn keys must be few enough for every task to hold.
    """
    keys = materialize(keys.distinct(), "sample_keys")
    counts = keys.groupBy("label").agg(F.count("*").alias("own")).withColumn("total", F.lit(max(1, keys.count())))
    # one row per label, then as many rows as the sample has texts
    drawn = keys.join(F.broadcast(counts), "label").where(drawn_by_hash(F.col("text_hash"), share)).select("label", "text_hash")
    return texts.select("text", F.xxhash64("text").alias("text_hash")) \
        .join(F.broadcast(materialize(drawn, "sample_drawn")), "text_hash").select("label", "text").distinct()
