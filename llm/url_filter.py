"""URL filters: a rule list, and boosted trees on the URL's spelling where no rule speaks.

The rules label the URLs they match; gradient-boosted trees learn from these labels to
judge the others by length, depth, digits, entropy, parameters and how their suffix is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwork.sources.sinks import materialize
from llm.samples import drawn_by_hash
from llm.tables import read

#: (verdict, host and path prefix). A rule fits its host and all subdomains; the longest wins.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: The trees are fitted on about this many labelled URLs at most, chosen by hash.
TRAINING_URLS = 20_000
#: Parts that the URLs under one host suffix are dealt in.
SUFFIX_PARTS = 32
FEATURES = ["length", "host_length", "depth", "host_labels", "digit_ratio", "hyphens", "entropy",
            "parameters", "suffix_length", "suffix_share", "has_extension", "has_fragment"]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without a ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), path


def matched_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """Struct (size, rule, verdict) of the longest rule that fits ``host`` and ``path``, or null."""
    found = []
    for verdict, rule in rules:
        host, slash, path = rule.partition("/")
        fits = (F.col("host") == host) | F.col("host").endswith("." + host)
        found.append(F.when(fits & F.col("path").startswith(slash + path), F.struct(
            F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*found))


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def lexical_features(urls: DataFrame) -> DataFrame:
    """The spelling of each URL as numbers; ``suffix_share`` is the share of all URLs under its last host label."""
    url = F.coalesce("url", F.lit(""))
    letters = F.split(url, "")
    size = F.greatest(F.length(url), F.lit(1)).cast("double")
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size
    rows = urls.withColumns({
        "suffix": F.substring_index("host", ".", -1),
        "length": F.length(url), "host_length": F.length("host"), "depth": _count(F.col("path"), "/"),
        "host_labels": _count(F.col("host"), "."), "digit_ratio": _count(url, "0123456789") / size,
        "hyphens": _count(F.col("host"), "-"),
        "entropy": F.aggregate(F.filter(F.array_distinct(letters), lambda c: c != ""), F.lit(0.0),
                               lambda total, c: total - share(c) * F.log2(share(c))),
        "parameters": _count(url, "="), "suffix_length": F.length(F.substring_index("host", ".", -1)),
        "has_extension": F.col("path").rlike(r"\.[A-Za-z0-9]+$").cast("int"), "has_fragment": F.instr(url, "#").cast("boolean").cast("int")})
    total = max(rows.count(), 1)
    uses = rows.groupBy("suffix").agg((F.count("*") / total).alias("suffix_share"))
    # a common suffix is dealt in parts, so its URLs never meet in one task
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SUFFIX_PARTS - 1).cast("long")))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("url"), F.lit(SUFFIX_PARTS)))
    return rows.join(uses.select("suffix", "suffix_share", parts.alias("part")), ["suffix", "part"]).drop("part")


def judged_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict and block_score of every page.

    The score is the trees' probability of a block, null where a rule decides. If the rules
    label nothing, other URLs are allowed; if they give one verdict only, others get that one.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    found = matched_rule(rules)
    urls = urls.withColumns({"rule": found["rule"], "by_rule": found["verdict"]})
    rows = materialize(lexical_features(urls), "url_features")
    labels = {r["by_rule"]: r["count"] for r in rows.where("rule IS NOT NULL").groupBy("by_rule").count().collect()}
    result = ["page_id", "host", "path", "rule"]
    if len(labels) < 2:
        return rows.select(*result, F.coalesce("by_rule", F.lit(next(iter(labels), "allow"))).alias("verdict"),
                           F.lit(None).cast("double").alias("block_score"))
    share = min(1.0, TRAINING_URLS / sum(labels.values()))
    chosen = drawn_by_hash(F.xxhash64("url"), F.lit(share))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    sample = vectors.transform(rows.where(F.col("rule").isNotNull() & chosen)) \
        .select("features", (F.col("by_rule") == "block").cast("double").alias("label"))
    model = GBTClassifier(maxIter=12, maxDepth=4, seed=7).fit(materialize(sample, "url_sample"))
    score = vector_to_array("probability")[1]
    judged = model.transform(vectors.transform(rows)).withColumn("block_score", F.when(F.col("rule").isNull(), score))
    return judged.select(*result, F.coalesce("by_rule", F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")).alias("verdict"), "block_score")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every URL of the ``pages`` table."""
    return judged_urls(read(spark, root, "pages", "page_id", "url"))
