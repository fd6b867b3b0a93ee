"""Stored layers of a warehouse that change together.

Every build writes its tables to folders of their own. A small list beside them says which
folders belong together, and a build counts once its list is written. Readers therefore see
all tables of the last finished build, also while the next one runs or after it has stopped.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwork.sources.sinks import small_splits


class LayerStore:
    """The layers under one folder; ``write`` stores tables, ``publish`` makes them the current ones."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.target, self.written = spark, target, {}

    @property
    def _list(self) -> str:
        return os.path.join(self.target, "published")

    def _builds(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("build long, layer string, folder string").parquet(self._list)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _current(self) -> tuple[int, dict[str, str]]:
        builds = self._builds()
        last = builds.agg(F.max("build")).first()[0] if builds is not None else None
        if last is None:
            return 0, {}
        # one row per layer
        return last, {r["layer"]: r["folder"] for r in builds.where(F.col("build") == last).collect()}

    def write(self, layer: str, rows: DataFrame) -> DataFrame:
        """Stores one table of the next build and reads it back; others may be made from it."""
        folder = f"{layer}-{uuid.uuid4().hex}"
        with small_splits(self.spark):
            rows.write.parquet(os.path.join(self.target, folder))
        self.written[layer] = folder
        return self.spark.read.schema(rows.schema).parquet(os.path.join(self.target, folder))

    def publish(self) -> None:
        """Makes all tables written since the last call current, all at once."""
        build = self._current()[0] + 1
        rows = [(build, layer, folder) for layer, folder in self.written.items()]
        self.spark.createDataFrame(rows, "build long, layer string, folder string").coalesce(1).write.mode("append").parquet(self._list)
        self.written = {}

    def read(self, layer: str) -> DataFrame | None:
        """The current table of a layer, or None if no finished build has it."""
        folder = self._current()[1].get(layer)
        return None if folder is None else self.spark.read.parquet(os.path.join(self.target, folder))

    def former_folders(self) -> list[str]:
        """Folders of earlier builds that no layer uses any more; deleting them is up to the owner."""
        builds = self._builds()
        if builds is None:
            return []
        # the newest build that has a layer need not be the last one
        used = set(self._current()[1].values())
        return sorted(os.path.join(self.target, r["folder"]) for r in builds.select("folder").distinct().collect() if r["folder"] not in used)
