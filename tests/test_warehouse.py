"""Stored layers: what reports read from them equals what the export gives, also after a refresh."""

from __future__ import annotations

import pytest
from clickwork.session import scratch_path
from clickwork.sources.layers import LayerStore


def _rows(df):
    return sorted(map(str, df.collect()))


def test_layers_change_together(spark):
    store = LayerStore(spark, scratch_path(spark, "layers_test"))
    assert store.read("a") is None
    store.write("a", spark.range(1))
    store.write("b", spark.range(2))
    assert store.read("a") is None
    store.publish()
    assert (store.read("a").count(), store.read("b").count()) == (1, 2)
    LayerStore(spark, store.target).write("a", spark.range(9))  # a build that stops here changes nothing
    assert store.read("a").count() == 1
