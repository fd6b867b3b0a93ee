"""Reading the text tables and keying texts by content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwork.sources.export import table_path

#: Columns that identify a text by its content: a 64-bit hash and the length in bytes.
TEXT_KEY = ["text_hash", "text_bytes"]


def read(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """One table of a warehouse folder, with only the named columns."""
    return spark.read.parquet(table_path(root, name)).select(*columns)


def with_text_key(df: DataFrame) -> DataFrame:
    """Adds the content key; a null text counts as empty.

    Rows are keyed by what they say, not by ``doc_id``, so null and repeated ids do no harm.
    """
    text = F.coalesce("text", F.lit(""))
    return df.withColumns({"text_hash": F.xxhash64(text), "text_bytes": F.octet_length(text).cast("long")})


def distinct_texts(documents: DataFrame) -> DataFrame:
    """Each different text once, with its key.

    Copies are dropped within every task before the shuffle, so a text that makes up a
    third of the table moves once per task, not once per row.
    """
    return with_text_key(documents.select("text")).dropDuplicates(TEXT_KEY)


def in_fold(divisor: int, remainder: int) -> Column:
    """True for documents whose crc32(doc_id as text) leaves ``remainder``; a null id never does."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor == remainder, F.lit(False))
