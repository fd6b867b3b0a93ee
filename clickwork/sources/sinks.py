"""Writing tables: materialised intermediates and date-partitioned outputs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from clickwork.session import scratch_path

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
_SPARKS_SPLITS = ("134217728b", "134217728", "128MB", "128m")
_FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
EVENTS_A_PARTITION = 100_000
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def fit_session(events: DataFrame) -> None:
    """Lets the session shuffle a large event table in more partitions than it would by itself.

    Joins and roll-ups sort what a partition holds, so with a fixed number a task's memory
    grows with the table. Adaptive execution joins partitions that turn out small. Spark reads
    the settings when a result is run, which is up to the caller, so they stay; they are only
    ever raised. Files are then read in the pieces of :func:`small_splits`, since a task that
    writes many partitions holds its whole piece.
    """
    spark = events.sparkSession
    now = int(spark.conf.get(_FIRST_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    wanted = events.count() // EVENTS_A_PARTITION
    if wanted > now:
        spark.conf.set(_FIRST_PARTITIONS, str(wanted))
        if spark.conf.get(_SPLIT_BYTES) in _SPARKS_SPLITS:
            spark.conf.set(_SPLIT_BYTES, "32m")


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Lets tasks read 32 MB of files each instead of Spark's 128 MB; a size set by the caller stays.

    Export files are packed tightly: 128 MB of them hold some two million events, and a
    task that sorts these, to group them or to write them by date, needs gigabytes.
    """
    before = spark.conf.get(_SPLIT_BYTES)
    if before in _SPARKS_SPLITS:
        spark.conf.set(_SPLIT_BYTES, "32m")
    try:
        yield
    finally:
        spark.conf.set(_SPLIT_BYTES, before)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage: later stages (and retries after a lost executor) start from
    the written table instead of recomputing the whole plan. The shuffle files behind
    it are of no further use, so Spark drops them as soon as the table is written. The
    tables themselves stay until the owner of the checkpoint folder clears it, unless
    they are steps of :func:`materialize_alone`.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(_DROP_SHUFFLES, "false")
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        with small_splits(spark):
            df.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    if (written := _written.get()) is not None:
        written.append(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_alone(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """:func:`materialize` for the table that ``make`` returns, without what was written on the way to it.

    A long job writes several times its input in steps that nothing reads once its result is
    there. Only tables that ``make`` itself has written go.
    """
    outer, steps = _written.get(), []
    token = _written.set(steps)
    try:
        table = materialize(make(), name)
    finally:
        _written.reset(token)
    if outer is not None:
        outer.append(steps[-1])
    spark = table.sparkSession
    for path in map(spark._jvm.org.apache.hadoop.fs.Path, steps[:-1]):
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return table


def write_partitioned(df: DataFrame, target: str, partition_col: str = "event_date",
                      mode: str = "overwrite") -> None:
    """Create or replace a table partitioned by ``partition_col``.

    No repartition by date: a busy date would land in one task. Shards arrive
    roughly in date order, so each task already holds few dates and the writer
    sorts within the task.
    """
    with small_splits(df.sparkSession):
        df.write.mode(mode).partitionBy(partition_col).parquet(target)


def append_rows(df: DataFrame, target: str, columns: list[str],
                partition_col: str = "event_date") -> None:
    """Positional insert: select ``columns`` in the target's order and append."""
    df.select(*columns).write.mode("append").partitionBy(partition_col).parquet(target)
