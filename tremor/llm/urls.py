"""URL filter: rules for known hosts, logistic regression for the rest.

The classifier works on hashed character n-grams of host and path, kept apart, and is trained from a
small table of labelled URLs. Everything runs as DataFrame and ML-library operations inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict for a host with its subdomains and all paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("org", "/", ALLOW),
    Rule("example.org", "/es/", BLOCK),
    Rule("example.org", "/en/1", BLOCK),
    Rule("com", "/fr/", ALLOW),
    Rule("com", "/de/", BLOCK),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in small letters and path of a URL; both empty for null or without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), CAPITALS, SMALL), part(2)


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Struct of the ``name`` and ``verdict`` of the longest rule that fits; null if none does."""
    fits = [F.when(((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
                   F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")))
            for rule in sorted(rules, key=lambda rule: (-len(rule.name), rule.name))]
    nothing = F.lit(None).cast("struct<name: string, verdict: string>")
    return F.coalesce(*fits, nothing)


def _grams(text: Column, size: int, mark: str) -> Column:
    places = F.when(F.length(text) >= size, F.sequence(F.lit(1), F.length(text) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda at: F.concat(F.lit(mark), F.substring(text, at, F.lit(size))))


def character_grams(host: Column, path: Column, sizes: tuple[int, ...] = (3, 4, 5)) -> Column:
    """All n-grams of host and path, each marked with where it comes from."""
    whole_host, whole_path = F.concat(F.lit("."), host, F.lit("/")), F.concat(path, F.lit("$"))
    return F.concat(*(_grams(text, size, mark) for mark, text in (("h", whole_host), ("p", whole_path)) for size in sizes))


def train_filter(labelled: DataFrame, features: int = 1 << 16) -> Callable[[DataFrame], DataFrame]:
    """Learn from rows of ``host``, ``path`` and ``blocked`` (0 or 1); rows with nulls are left out.

    Returns a function that adds ``blocked_chance`` to a table with ``host`` and ``path``. With labels of
    one kind only, or none, the chance is the share of blocked ones, 0 if there are none.
    """
    hashing = HashingTF(numFeatures=features, binary=True, inputCol="_grams", outputCol="_features")
    featured = lambda urls: hashing.transform(urls.withColumn("_grams", character_grams(F.col("host"), F.col("path"))))
    labelled = labelled.dropna(subset=["host", "path", "blocked"])
    kinds = labelled.agg(F.min("blocked"), F.max("blocked")).first()
    if kinds[0] == kinds[1]:
        return lambda urls: urls.withColumn("blocked_chance", F.lit(float(kinds[0] or 0)))
    model = LogisticRegression(
        featuresCol="_features", labelCol="blocked", predictionCol="_prediction", rawPredictionCol="_raw",
        probabilityCol="_chances", maxIter=40, regParam=0.001).fit(featured(labelled.select("host", "path", "blocked")))

    def judge(urls: DataFrame) -> DataFrame:
        scored = model.transform(featured(urls)).withColumn("_margins", vector_to_array("_chances"))
        return scored.withColumn("blocked_chance", F.element_at("_margins", 2)).drop(
            "_grams", "_features", "_prediction", "_raw", "_chances", "_margins")

    return judge


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, max_labelled: int = 20_000) -> DataFrame:
    """Verdict on the URL of every page: its rule's, or else the classifier's.

    The pages that a rule judges are the labelled examples, so the classifier carries the policy over to
    hosts that no rule names. It learns from at most ``max_labelled`` distinct URLs, those of lowest hash.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn(
        "found", fitting_rule(F.col("host"), F.col("path"), rules))
    labelled = (urls.where("found IS NOT NULL").select("host", "path", (F.col("found.verdict") == BLOCK).cast("int").alias("blocked"))
                .distinct().orderBy(F.xxhash64("host", "path"), "host", "path").limit(max_labelled))
    judged = train_filter(labelled)(urls)
    return judged.select("page_id", "host", "path", F.col("found.name").alias("rule"), F.coalesce(
        "found.verdict", F.when(F.col("blocked_chance") > 0.5, BLOCK).otherwise(ALLOW)).alias("verdict"), "blocked_chance")
