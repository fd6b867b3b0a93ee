"""From raw documents to a training mix: five stages, each a Spark job on the last one's table.

``run(spark, folder)`` reads ``documents`` and ``benchmark`` of a warehouse folder. Every
stage gets the documents its predecessor kept and returns documents with the same columns;
its table is written and read again, so a lost executor costs one stage at most. What a
stage has written on the way is removed, so disk use does not add up over the stages.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwork.sources.sinks import materialize_alone
from llm.decontamination import leaked_passages
from llm.jaccard_join import near_duplicates
from llm.language_id import fit_languages, identified
from llm.repeated_strings import without_repeats
from llm.source_mixing import mixed_documents
from llm.tables import TEXT_KEY, read, with_text_key


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents whose text has a letter and is near one of the languages labelled in ``lang``."""
    return identified(docs, fit_languages(docs), docs.columns).where(~F.col("rejected")).select(*docs.columns)


def _first_of_groups(docs: DataFrame) -> DataFrame:
    found = near_duplicates(docs)
    grouped = found.where("n_shingles > 0")
    first = grouped.groupBy("root").agg(F.min(F.struct("doc_id", *TEXT_KEY)).alias("first")).select("first.*")
    alone = found.where("n_shingles = 0").select("doc_id", *TEXT_KEY).distinct()
    return first.union(alone).select(F.col("doc_id").alias("_id"), *(F.col(c).alias(f"_{c}") for c in TEXT_KEY))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate component: the smallest doc_id, then the smallest text key."""
    chosen = materialize_alone(partial(_first_of_groups, docs), "first_of_groups")
    keyed = with_text_key(docs)
    same = keyed["doc_id"].eqNullSafe(chosen["_id"])
    for c in TEXT_KEY:
        same = same & (keyed[c] == chosen[f"_{c}"])
    return keyed.dropDuplicates(["doc_id", *TEXT_KEY]).join(chosen, same, "left_semi").select(*docs.columns)


def without_long_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts byte strings of 400 and more that repeat; a document with nothing left goes.

    A character that a cut goes through is dropped, and n_chars follows the text.
    """
    others = [c for c in docs.columns if c != "text"]
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    cut = without_repeats(docs, others).withColumn(
        "text", F.when(F.col("n_removed") > 0, F.replace(text, F.lit("�"), F.lit(""))).otherwise(F.col("kept").cast("string")))
    cut = cut.where((F.col("n_removed") == 0) | (F.length(F.trim("text")) > 0))
    if "n_chars" in others:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of an evaluation item."""
    leaks = leaked_passages(docs, read(spark, sf_dir, "benchmark", "item_id", "text")).select(*TEXT_KEY).distinct()
    return with_text_key(docs).join(leaks, TEXT_KEY, "left_anti").select(*docs.columns)


def _copies(docs: DataFrame, key: list[str]) -> DataFrame:
    return mixed_documents(docs).groupBy(*key).agg(F.sum("copies").cast("int").alias("copies")) \
        .where("copies > 0").withColumnsRenamed({c: f"_{c}" for c in [*key, "copies"]})


def mixed_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each document as often as the source mix says; copies are rows of their own."""
    key = ["doc_id", *TEXT_KEY]
    copies = materialize_alone(partial(_copies, docs, key), "copies")
    keyed = with_text_key(docs).dropDuplicates(key)
    same = keyed["doc_id"].eqNullSafe(copies["_doc_id"])
    for c in TEXT_KEY:
        same = same & (keyed[c] == copies[f"_{c}"])
    return keyed.join(copies, same).select(*docs.columns, F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy")).drop("_copy")


STAGES = [
    ("language identification", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated strings", without_long_repeats),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix made from the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize_alone(partial(stage, spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
