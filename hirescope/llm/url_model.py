"""Judges URLs by host and path rules, and by a model where no rule fits.

The rules label the URLs they fit.  Gradient-boosted trees learn from these labels
what blocked URLs look like (length, depth, digits, entropy, parameters, and how
often each host suffix is blocked) and judge the rest.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.store import saved

# (host, path prefix, verdict); a rule also holds for the subdomains of its host.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
# Labelled URLs the model is fitted on; a larger set is thinned evenly by hash.
TRAINING_URLS = 200_000
# Labelled URLs a suffix needs before its own block rate outweighs the overall one.
SUFFIX_WEIGHT = 20

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ("url_length", "host_length", "host_labels", "path_depth", "digit_ratio",
            "hyphens", "entropy", "parameters", "longest_label", "suffix_rate")


def host_of(url: Column) -> Column:
    """Host of a URL with ASCII letters in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Path of a URL up to its query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple = RULES) -> Column:
    """The longest rule that fits, as ``host/path``, or null."""
    found = F.lit(None).cast("string")
    for name, prefix, _ in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(prefix)
        found = F.when(fits, name + prefix).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character: lengths of the runs of equal characters, once sorted."""
    size = F.greatest(F.length(text), F.lit(1))
    chars = F.concat(F.sort_array(F.split(text, "")), F.array(F.lit("")))

    def count(state: Column, char: Column) -> Column:
        same = char == state["char"]
        run = state["run"]
        return F.struct(
            char.alias("char"), F.when(same, run + 1).otherwise(1.0).alias("run"),
            (state["sum"] + F.when(same, 0.0).otherwise(run * F.log2(run))).alias("sum"))

    start = F.struct(F.lit("").alias("char"), F.lit(1.0).alias("run"), F.lit(0.0).alias("sum"))
    return F.log2(size) - F.aggregate(chars, start, count)["sum"] / size


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the lexical features of ``url``, ``host`` and ``path``, and the host's suffix."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    labels = F.split(host, r"\.")
    return urls.select(
        "*", F.element_at(labels, -1).alias("suffix"),
        F.length(url).cast("double").alias("url_length"),
        F.length(host).cast("double").alias("host_length"),
        F.size(labels).cast("double").alias("host_labels"),
        F.regexp_count(path, F.lit("/[^/]")).cast("double").alias("path_depth"),
        (F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1))).alias("digit_ratio"),
        F.regexp_count(url, F.lit("-")).cast("double").alias("hyphens"),
        _entropy(url).alias("entropy"),
        F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double").alias("parameters"),
        F.array_max(F.transform(labels, F.length)).cast("double").alias("longest_label"))


def _with_suffix_rates(rows: DataFrame, rates: DataFrame, overall: float) -> DataFrame:
    return (rows.join(rates, F.col("suffix") == F.col("of_suffix"), "left")
            .withColumn("suffix_rate", F.coalesce("rate", F.lit(overall))))


def judge_urls(pages: DataFrame, rules: tuple = RULES, training_urls: int = TRAINING_URLS,
               ) -> DataFrame:
    """Verdict on every row's ``url``.

    Returns the input's columns in ``row`` with ``host``, ``path``, ``rule`` (null if
    none fits), ``verdict`` and ``block_probability`` (null where a rule decides).
    Without labelled URLs of both kinds there is nothing to learn from: the rest is
    then allowed, or gets the only verdict known.  Null URLs have an empty host and path
    and are judged like any other.
    """
    url = F.col("url")
    parts = pages.select(F.struct(*pages.columns).alias("row"), url, host_of(url).alias("host"),
                         path_of(url).alias("path"))
    parts = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*[F.lit(x) for host, path, v in rules for x in (host + path, v)])
    ruled = verdicts[F.col("rule")]

    labelled = parts.where("rule is not null").select(
        "url", "host", "path", (ruled == "block").cast("double").alias("label"))
    total, blocked = labelled.agg(F.count("*"), F.sum("label")).first()
    if not total or blocked in (0, total):
        only = "block" if total and blocked else "allow"
        return parts.select("row", "host", "path", "rule",
                            F.coalesce(ruled, F.lit(only)).alias("verdict"),
                            F.lit(None).cast("double").alias("block_probability"))

    overall = blocked / total
    chosen = F.shiftrightunsigned(F.xxhash64("url"), 11) / F.lit(2.0 ** 53) < training_urls / total
    rates = saved(
        labelled.groupBy(F.element_at(F.split("host", r"\."), -1).alias("of_suffix"))
        .agg(((F.sum("label") + SUFFIX_WEIGHT * overall) / (F.count("*") + SUFFIX_WEIGHT)).alias("rate")),
        "suffix-rates")
    training = saved(_with_suffix_rates(lexical_features(labelled.where(chosen)), rates, overall)
                     .select("label", *FEATURES), "labelled-urls")
    trees = GBTClassifier(maxIter=10, maxDepth=4, maxBins=64, stepSize=0.3, seed=11,
                          featuresCol="features", labelCol="label")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = PipelineModel([assembler, trees.fit(assembler.transform(training))])

    features = _with_suffix_rates(lexical_features(parts), rates, overall)
    scored = model.transform(features)
    chance = vector_to_array("probability")[1]
    return scored.select("row", "host", "path", "rule",
                         F.coalesce(ruled, F.when(chance >= 0.5, "block").otherwise("allow")).alias("verdict"),
                         F.when(F.col("rule").isNull(), chance).alias("block_probability"))


def run_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow-or-block verdict on the URL of every crawled page."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("row.page_id", "host", "path", "rule", "verdict",
                                    "block_probability")
