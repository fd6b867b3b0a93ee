"""Quality rules with host verdicts: bad documents go, and so do hosts that mostly send them.

A document fails the base rules if it is very short or repeats itself. The failures are
counted by source; each source's failure rate is shrunk towards the overall rate with a
beta prior fitted to all sources, so that three bad documents do not condemn a host of
three; sources whose shrunk rate is above a limit lose all their documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwork.sources.sinks import materialize
from llm.tables import read

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8
#: Sources above this shrunk failure rate are dropped.
MAX_FAILURE_RATE = 0.5

WORD = r"[^\x20\x09-\x0D]+"
_BLANKS = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"


def _rest(array: Column) -> Column:
    """The array without its first element."""
    return F.slice(array, F.lit(2), F.greatest(F.size(array) - 1, F.lit(0)))


def document_rules(documents: DataFrame, *keep: str) -> DataFrame:
    """The measures and the base verdict of each text, next to the columns ``keep``.

    A null text has no words and fails. Everything stays within the row: windows of eight
    words are hashed, and only texts with a repeated hash are sorted to find where.
    """
    rows = documents.select(*keep, F.coalesce("text", F.lit("")).alias("_text"))
    rows = rows.select(
        *keep, F.regexp_extract_all("_text", F.lit(WORD), F.lit(0)).alias("_words"),
        F.translate("_text", _BLANKS, "").alias("_solid"),
        F.filter(F.split("_text", "\n"), lambda x: F.length(F.translate(x, _BLANKS, "")) > 0).alias("_lines"))
    last = F.size("_words") - WINDOW_WORDS + 1
    rows = rows.select(
        *keep, F.size("_words").cast("long").alias("n_words"), F.length("_solid").cast("long").alias("word_chars"),
        (F.length("_solid") - F.length(F.translate("_solid", _SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(last > 1, F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice("_words", i, WINDOW_WORDS))))
        .otherwise(F.array().cast("array<long>")).alias("_windows"))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    rows = rows.withColumn("_sorted", F.when(repeats, F.array_sort(
        F.transform("_windows", lambda x, i: F.struct(x.alias("h"), i.alias("at"))))))
    # start positions of windows whose hash equals a neighbour's in sorted order
    pairs = F.filter(F.zip_with("_sorted", _rest(F.col("_sorted")), lambda a, b: F.when(a["h"] == b["h"], F.array(a["at"], b["at"]))),
                     lambda x: x.isNotNull())
    rows = rows.withColumn("_at", F.array_sort(F.array_distinct(F.flatten(pairs))))
    gaps = F.zip_with("_at", _rest(F.col("_at")), lambda a, b: F.least(F.lit(WINDOW_WORDS), F.coalesce(b - a, F.lit(WINDOW_WORDS))))
    rows = rows.withColumn("n_repeat_words", F.coalesce(F.aggregate(gaps, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return rows.drop("_windows", "_sorted", "_at").withColumn("base_failed", failed)


def host_verdicts(rules: DataFrame) -> DataFrame:
    """(source, failure_rate, host_kept) with rates shrunk by an empirical beta prior.

    The prior has the mean of all documents and the spread between sources that chance
    does not explain. Documents without a source are no host: they share a row that is kept.
    """
    hosts = rules.groupBy("source").agg(F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    hosts = materialize(hosts, "hosts")
    all_of = hosts.where("source IS NOT NULL").agg(
        F.sum("n").alias("n"), F.sum("failed").alias("failed"), F.count("*").alias("k"),
        F.sum(F.col("failed") * F.col("failed") / F.col("n")).alias("squares"), F.sum(F.col("n") * F.col("n")).alias("nn")).first()
    n, k = all_of["n"] or 0, all_of["k"]
    mean = (all_of["failed"] or 0) / n if n else 0.0
    # variance between sources, by analysis of variance; the prior counts for `weight` documents
    weight = float(n or 1)
    if k > 1 and 0 < mean < 1:
        chance = mean * (1 - mean)
        between = (all_of["squares"] - n * mean * mean - (k - 1) * chance) / (n - all_of["nn"] / n)
        weight = min(weight, max(1.0, chance / between - 1)) if between > 0 else weight
    rate = (F.col("failed") + F.lit(mean * weight)) / (F.col("n") + F.lit(weight))
    return hosts.select("source", rate.alias("failure_rate"),
                        (F.col("source").isNull() | (rate <= MAX_FAILURE_RATE)).alias("host_kept"))


def judged_documents(documents: DataFrame) -> DataFrame:
    """Every document with its measures, base verdict, its host's failure rate and ``kept``."""
    rules = materialize(document_rules(documents, "doc_id", "source"), "document_rules")
    hosts = host_verdicts(rules).withColumnRenamed("source", "host")
    return rules.join(hosts, F.col("source").eqNullSafe(F.col("host")), "left") \
        .withColumn("kept", ~F.col("base_failed") & F.col("host_kept")).drop("host", "host_kept")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdicts of the whole ``documents`` table."""
    return judged_documents(read(spark, root, "documents", "doc_id", "source", "text"))
