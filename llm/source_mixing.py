"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, how often the mix takes it. Among all rates that give each
source its target number of words, the ones nearest to 1 in relative entropy have the form
exp(multiplier * tilt): one multiplier per source, and a tilt between 0 and 1 that grows
with the document's length, so short documents stay near one copy and long ones carry the
adjustment. The multipliers solve a convex dual by Newton steps, each one aggregation over
the counts of documents by source and length. The rates are then rounded into whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwork.sources.sinks import materialize
from llm.quality_rules import WORD
from llm.tables import TEXT_KEY, read, with_text_key

WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
#: Documents with at least this share of their source's words are rounded one by one.
LARGE_SHARE = 0.02
_SPREAD = 64
_TOLERANCE = 1e-6


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(source, source_size, target): shares of all words by weight, none above MAX_COPIES times its source.

    Sources are ranked by code point, null last, and take the weights in turn. What a
    source cannot take is shared out again by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # the rank: range partitions in order, then the place within each
    parts = materialize(sources.repartitionByRange(F.col("source").asc_nulls_last())
                        .withColumn("part", F.spark_partition_id()), "sources")
    before = parts.groupBy("part").count().withColumn(
        "before", F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
    place = F.row_number().over(Window.partitionBy("part").orderBy(F.col("source").asc_nulls_last())) - 1
    rank = (F.coalesce("before", F.lit(0)) + place) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank + 1).cast("int"))
    ranked = materialize(parts.join(before, "part").select("source", "source_size", weight.alias("weight")), "weights")
    most, level = F.col("source_size") * MAX_COPIES, 0.0
    while True:  # each pass settles the sources that are full at the present level
        full = most <= F.col("weight") * F.lit(level)
        row = ranked.agg(F.sum("source_size").alias("all"), F.sum(F.when(full, most)).alias("given"),
                         F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        higher = ((row["all"] or 0) - (row["given"] or 0)) / row["open"] if row["open"] else level
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return ranked.select("source", "source_size", F.least(most.cast("double"), F.col("weight") * F.lit(level)).alias("target"))


def _rate(multiplier: Column, size: Column, mean: Column) -> Column:
    return F.least(F.lit(float(MAX_COPIES)), F.exp(multiplier * size / (size + mean)))


def balanced_multipliers(counts: DataFrame, goals: DataFrame) -> DataFrame:
    """(source_key, multiplier, mean): Newton steps on the dual until every source meets its goal.

    ``counts`` has (source_key, size, n), ``goals`` (source_key, goal). Steps are taken on
    the logarithm of the words, and kept within the bracket that earlier steps have shown.
    """
    means = counts.groupBy("source_key").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"), F.sum(F.col("size") * F.col("n")).alias("total"))
    state = means.join(goals, "source_key").where("goal > 0").select(
        "source_key", "mean", "goal", F.lit(-60.0).alias("low"), F.lit(60000.0).alias("high"),
        F.log(F.col("goal") / F.col("total")).alias("multiplier"))
    for _ in range(60):
        state = materialize(state, "multipliers")
        rate = _rate(F.col("multiplier"), F.col("size"), F.col("mean"))
        words = F.col("size") * F.col("n") * rate
        slope = F.when(rate < MAX_COPIES, words * F.col("size") / (F.col("size") + F.col("mean"))).otherwise(0.0)
        now = counts.join(state, "source_key").groupBy("source_key").agg(F.sum(words).alias("words"), F.sum(slope).alias("slope"))
        step = state.join(now, "source_key").withColumn("error", F.log(F.col("words") / F.col("goal")))
        step = materialize(step, "newton_step")
        worst = step.agg(F.max(F.when(F.col("high") - F.col("low") > 1e-9 * F.abs("multiplier"), F.abs("error")))).first()[0]
        if worst is None or worst < _TOLERANCE:
            break
        low = F.when(F.col("error") < 0, F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(F.col("error") > 0, F.col("multiplier")).otherwise(F.col("high"))
        newton = F.col("multiplier") - F.col("error") * F.col("words") / F.col("slope")
        inside = (F.col("slope") > 0) & (newton > low) & (newton < high)
        state = step.select("source_key", "mean", "goal", low.alias("low"), high.alias("high"),
                            F.when(F.abs("error") < _TOLERANCE, F.col("multiplier")).when(inside, newton)
                            .otherwise((low + F.least(high, F.greatest(low * 2, low + 4))) / 2).alias("multiplier"))
    return state.select("source_key", "multiplier", "mean")


def _large_copies(rows: DataFrame) -> DataFrame:
    """(source_key, large, rest): copies of the few largest documents of each source.

    Longest first, then by doc_id and text, each rounding passes its error to the next document. There are at most
    1 / LARGE_SHARE of them in a source.
    """
    rate = F.col("target") / F.col("source_size")
    listed = rows.groupBy("source_key", "target", "source_size").agg(
        F.sort_array(F.collect_list(F.struct("size", "doc_id", *TEXT_KEY, "place")), asc=False).alias("items"))
    start = F.struct(F.lit(0.0).alias("error"), F.lit(0).cast("long").alias("words"), F.array().cast("array<struct<place:long,copies:int>>").alias("done"))

    def take(state, item):
        wanted = rate * item["size"] + state["error"]
        copies = F.least(F.greatest(F.round(wanted / item["size"]), F.lit(0)), F.lit(MAX_COPIES)).cast("int")
        return F.struct((wanted - copies * item["size"]).alias("error"), (state["words"] + copies * item["size"]).alias("words"),
                        F.concat(state["done"], F.array(F.struct(item["place"].alias("place"), copies.alias("copies")))).alias("done"))

    return listed.select("source_key", F.aggregate("items", start, take).alias("taken")) \
        .select("source_key", "taken.words", "taken.done")


def mixed_documents(documents: DataFrame) -> DataFrame:
    """Every document with size, source_size, target, copies and taken (its words times its copies).

    Keeps doc_id and the text's key. A null text has no words and is never taken. Repeated
    rows are documents of their own. The same table always gives the same mix.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = with_text_key(documents.select("doc_id", "source", "text")).withColumn("size", size).drop("text")
    sizes = materialize(sizes.withColumn("place", F.monotonically_increasing_id()), "sizes")
    targets = source_targets(sizes)
    rows = sizes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    key = F.xxhash64(F.col("source").isNull(), F.coalesce("source", F.lit("")))
    rows = materialize(rows.withColumn("source_key", key), "sized_documents")

    is_large = F.col("size") >= F.greatest(F.col("source_size") * LARGE_SHARE, F.lit(1))
    large = materialize(_large_copies(rows.where(is_large)), "large_documents")
    small = rows.where(~is_large & (F.col("size") > 0))
    left = targets.withColumn("source_key", key).join(large.select("source_key", "words"), "source_key", "left") \
        .select("source_key", (F.col("target") - F.coalesce("words", F.lit(0))).alias("goal"))
    counts = materialize(small.groupBy("source_key", "size").agg(F.count("*").alias("n")), "size_counts")
    rated = small.join(balanced_multipliers(counts, left), "source_key", "left").withColumn(
        "rate", F.coalesce(_rate(F.col("multiplier"), F.col("size"), F.col("mean")), F.lit(0.0)))

    # whole copies: where the running total of rates, by falling length, passes a whole number.
    # Totals run within slices of a source; a slice starts where the ones before it end.
    slices = [F.col("source_key"), (-F.floor(F.log2("size") * 4)).alias("band"), F.pmod(F.xxhash64("doc_id", *TEXT_KEY), F.lit(_SPREAD)).alias("part")]
    rated = materialize(rated.select("place", "doc_id", *TEXT_KEY, "size", "rate", *slices), "rates")
    group = ["source_key", "band", "part"]
    ahead = Window.partitionBy("source_key").orderBy("band", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rated.groupBy(*group).agg(F.sum("rate").alias("total")).withColumn("start", F.coalesce(F.sum("total").over(ahead), F.lit(0.5)))
    within = Window.partitionBy(*group).orderBy(F.desc("size"), "doc_id", *TEXT_KEY, "place")
    running = F.col("start") + F.sum("rate").over(within.rowsBetween(Window.unboundedPreceding, 0))
    rounded = rated.join(starts.drop("total"), group).withColumn("upto", running) \
        .select("place", F.least(F.lit(MAX_COPIES), F.floor("upto") - F.floor(F.col("upto") - F.col("rate"))).cast("int").alias("copies"))
    copies = rounded.union(large.select(F.explode("done").alias("d")).select("d.place", "d.copies"))
    return rows.join(copies, "place", "left").withColumn("copies", F.coalesce("copies", F.lit(0))) \
        .select("doc_id", *TEXT_KEY, "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often the mix takes each document of the whole ``documents`` table."""
    return mixed_documents(read(spark, root, "documents", "doc_id", "source", "text")).drop(*TEXT_KEY)
