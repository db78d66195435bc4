"""Judge URLs by host and path rules, and by gradient-boosted trees elsewhere.

The trees see lexical features only: length, depth, digit ratio, character
entropy, parameters, and how often URLs of the same host suffix were blocked.
They learn from labelled URLs; where none are given, the URLs that a rule
decides are the labelled ones.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.common import checkpointed, read_table, unit_hash
from clickscope.operators.joins import broadcast_if_small

#: (host and path prefix, verdict)
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
#: Labelled URLs the trees learn from at most, chosen by hash.
TRAINING_ROWS = 20_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ("length", "depth", "digits", "entropy", "parameters", "labels", "hyphens", "suffix_blocked")


def host_of(url: Column) -> Column:
    """Lower-cased host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Path with its slash, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest rule that fits (null if none). A rule fits its host and all
    subdomains where the path starts with the rule's path."""
    fits = []
    for rule, _ in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        name, slash, rest = rule.partition("/")
        there = (host == name) | host.endswith(f".{name}")
        fits.append(F.when(there & path.startswith(slash + rest), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def suffix_of(host: str) -> Column:
    """The last label of a host name."""
    return F.substring_index(host, ".", -1)


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls`` (url, host, path) with lexical columns and the host's suffix."""
    url = F.coalesce("url", F.lit(""))
    n = F.greatest(F.length(url), F.lit(1))
    chars = F.split(url, "")
    share = F.transform(
        F.array_distinct(chars), lambda c: (n - F.length(F.replace(url, c, F.lit("")))) / n
    )
    entropy = F.aggregate(share, F.lit(0.0), lambda a, p: a - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    return urls.select(
        "*",
        F.length(url).cast("double").alias("length"),
        F.regexp_count("path", F.lit("/[^/]")).cast("double").alias("depth"),
        (F.regexp_count(url, F.lit("[0-9]")) / n).alias("digits"),
        entropy.alias("entropy"),
        F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double").alias("parameters"),
        F.size(F.split("host", r"\.")).cast("double").alias("labels"),
        F.regexp_count("host", F.lit("-")).cast("double").alias("hyphens"),
        suffix_of("host").alias("suffix"),
    )


class UrlFilter:
    """Trees learned from a sample of labelled URLs, and suffix statistics of all."""

    def __init__(self, labelled: DataFrame, most: int = TRAINING_ROWS, trees: int = 10, depth: int = 4):
        """``labelled``: (url, host, path, blocked) with ``blocked`` 0 or 1."""
        suffixes = checkpointed(
            labelled.groupBy(suffix_of("host").alias("suffix")).agg(F.count("*").alias("n"), F.sum("blocked").alias("hits"))
        )
        n, hits = (x or 0 for x in suffixes.agg(F.sum("n"), F.sum("hits")).first())
        # Both labels weigh the same, however often each occurs.
        bad = F.col("hits") * (n / (2 * max(hits, 1)))
        good = (F.col("n") - F.col("hits")) * (n / (2 * max(n - hits, 1)))
        self.suffixes = broadcast_if_small(suffixes.select("suffix", ((bad + 1) / (bad + good + 2)).alias("suffix_blocked")))
        sample = labelled.where(unit_hash("url") < min(1.0, most / max(n, 1)))
        rows = checkpointed(lexical_features(sample))
        classes = {r.blocked: r["count"] for r in rows.groupBy("blocked").count().collect()}
        self.only = None if len(classes) == 2 else float(max(classes, default=0))
        weight = F.when(F.col("blocked") == 1, 1 / classes.get(1.0, 1)).otherwise(1 / classes.get(0.0, 1))
        rows = rows.withColumn("weight", weight * (sum(classes.values()) / 2))
        if self.only is None:
            gbt = GBTClassifier(
                labelCol="blocked", weightCol="weight", featuresCol="features", maxIter=trees, maxDepth=depth, maxBins=32, seed=7
            )
            self.model = gbt.fit(self._vectors(rows).select("features", "blocked", "weight"))

    def _vectors(self, rows: DataFrame) -> DataFrame:
        known = rows.join(self.suffixes, "suffix", "left").fillna(
            {"suffix_blocked": 0.5}
        )
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(known)

    def score(self, urls: DataFrame) -> DataFrame:
        """``urls`` (page_id, url, host, path, rule) with ``blocked_score`` from 0 to 1."""
        columns = urls.columns
        if self.only is not None:
            return urls.withColumn("blocked_score", F.lit(self.only))
        scored = self.model.transform(self._vectors(lexical_features(urls)))
        return scored.select(*columns, vector_to_array("probability")[1].alias("blocked_score"))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, blocked_score) for every page.

    The rule decides where one fits, else the trees. Pages without a URL have an
    empty host and path and no rule. If all labelled URLs share one label, so
    does every verdict; without any the verdict is ``allow``.
    """
    parts = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = parts.withColumn("rule", rule_of(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce(*(F.when(F.col("rule") == r, v) for r, v in rules), F.lit(None).cast("string"))
    labelled = ruled.where("rule is not null").select(
        "url", "host", "path", (verdict == "block").cast("double").alias("blocked")
    )
    learned = F.when(F.col("blocked_score") >= 0.5, "block").otherwise("allow")
    return (
        UrlFilter(labelled)
        .score(ruled)
        .select("page_id", "host", "path", "rule", F.coalesce(verdict, learned).alias("verdict"), "blocked_score")
    )


def url_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
