"""URL filter: listed rules first, then boosted trees on how a URL is spelled.

The URLs that a rule decides are the labelled ones. Gradient-boosted trees
learn from their spelling alone (length, depth, digits, entropy, parameters
and how often their suffix was allowed) and judge the URLs without a rule.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.llm.frames import saved
from lakeworks.sources.tables import read_table

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SUFFIX_PRIOR = 10
FOLDS = 5


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, below a path."""

    verdict: str
    place: str

    def fits(self, host: Column, path: Column) -> Column:
        """Whether the rule covers a URL."""
        name, _, below = self.place.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{below}")


#: Verdicts given by hand.
LISTED = (
    Rule("allow", "com/"),
    Rule("block", "example.com/en/"),
    Rule("allow", "www.example.com/en/"),
    Rule("block", "net/es/"),
    Rule("block", "net/fr/"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A to Z in lower case, and path; both empty without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", k), F.lit("")) for k in (1, 2))
    return F.translate(host, CAPITALS, SMALL), path


def _count(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("double")


def _entropy(text: Column) -> Column:
    """Bits per character of a text."""
    size = F.length(text)
    shares = F.transform(F.array_distinct(F.split(text, "")),
                         lambda c: (size - F.length(F.replace(text, c, F.lit("")))) / size)
    return F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))


def spelling_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Numbers that describe how a URL is spelled."""
    size = F.greatest(F.length(url), F.lit(1)).cast("double")
    return {
        "url_length": F.length(url).cast("double"), "host_length": F.length(host).cast("double"),
        "path_length": F.length(path).cast("double"), "host_depth": _count(host, "."), "path_depth": _count(path, "/"),
        "digit_ratio": _count(url, "0123456789") / size, "hyphens": _count(host, "-"),
        "parameters": _count(F.regexp_extract(url, r"\?([^#]*)", 1), "="),
        "entropy": F.when(F.length(url) > 0, _entropy(url)).otherwise(0.0),
    }


class SpellingModel:
    """Boosted trees over spelling features, and the share of allowed URLs per host suffix.

    A suffix counts as unknown unless URLs of both verdicts have it: a rule that
    blocks a part of a suffix says nothing about the rest. While the trees are
    fitted, a URL sees the share among URLs of other folds only, as an unlabelled
    one would.
    """

    def __init__(self, labelled: DataFrame, features: list[str]):
        """``labelled`` has ``suffix``, ``label`` (1 allow, 0 block), ``fold`` and the features, and is of bounded size."""
        counts = (labelled.groupBy(F.col("suffix").alias("_suffix"), F.col("fold").alias("without"))
                  .agg(F.sum("label").alias("allowed"), F.count("*").alias("n")))
        every = Window.partitionBy("_suffix")
        others = counts.select("_suffix", "without", *((F.sum(c).over(every) - F.col(c)).alias(c) for c in ("allowed", "n")))
        totals = (counts.groupBy("_suffix").agg(F.sum("allowed").alias("allowed"), F.sum("n").alias("n"))
                  .select("_suffix", F.lit(None).cast("int").alias("without"), "allowed", "n"))
        self.suffixes = saved(
            others.unionByName(totals).where("allowed between 1 and n - 1")
            .select("_suffix", "without", ((F.col("allowed") + SUFFIX_PRIOR * 0.5) / (F.col("n") + SUFFIX_PRIOR))
                    .alias("suffix_share")), "url_filter")
        self.assembler = VectorAssembler(inputCols=[*features, "suffix_share"], outputCol="_features")
        labels = sorted(row[0] for row in labelled.select("label").distinct().collect())
        self.only = None if len(labels) == 2 else float(labels[0]) if labels else 1.0
        self.trees: Model | None = None
        if self.only is None:
            self.trees = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=20, maxDepth=4, seed=7).fit(
                self._with_features(labelled).select("_features", "label"))

    def _with_features(self, rows: DataFrame) -> DataFrame:
        fold = F.col("fold") if "fold" in rows.columns else F.lit(None)
        joined = rows.join(F.broadcast(self.suffixes), (F.col("suffix") == F.col("_suffix"))
                           & F.col("without").eqNullSafe(fold), "left")
        return self.assembler.transform(joined.fillna({"suffix_share": 0.5}))

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``allow_score``, the probability from 0 to 1 that a URL is one to allow."""
        if self.trees is None:
            return rows.withColumn("allow_score", F.lit(self.only))
        return self.trees.transform(self._with_features(rows)).withColumn("allow_score", vector_to_array("probability")[1])


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = LISTED, max_labelled: int = 20_000) -> DataFrame:
    """Rule and verdict for every page's URL.

    ``pages`` has ``page_id`` and ``url``; other columns are ignored. Returns
    these with ``host``, ``path``, ``rule`` (null if none fits), ``verdict``
    (``allow`` or ``block``) and ``allow_score``. Of several rules that fit, the
    longest decides. The trees are fitted on at most ``max_labelled`` different
    URLs that a rule decides, picked by hash. If those all have one verdict, or
    there are none, all other URLs get that verdict, or ``allow``. A null URL is
    treated as an empty one.
    """
    url = F.coalesce("url", F.lit(""))
    host, path = url_parts(url)
    parts = pages.select("page_id", url.alias("url"), host.alias("host"), path.alias("path"))
    longest_first = sorted(rules, key=lambda rule: -len(rule.place))
    fits = [rule.fits(F.col("host"), F.col("path")) for rule in longest_first]
    features = spelling_features(F.col("url"), F.col("host"), F.col("path"))
    described = parts.select(
        "*", F.coalesce(F.lit(None), *(F.when(fit, rule.place) for fit, rule in zip(fits, longest_first))).alias("rule"),
        F.coalesce(F.lit(None), *(F.when(fit, rule.verdict) for fit, rule in zip(fits, longest_first))).alias("listed"),
        F.substring_index("host", ".", -1).alias("suffix"))
    picked = (described.where("rule is not null").select("url", "host", "path", "suffix", "listed").distinct()
              .orderBy(F.xxhash64("url"), "url").limit(max_labelled))
    labelled = saved(picked.select("suffix", (F.col("listed") == "allow").cast("double").alias("label"),
                                   F.pmod(F.xxhash64("url"), F.lit(FOLDS)).cast("int").alias("fold"), *(column.alias(name) for name, column in features.items())), "url_filter")
    scored = SpellingModel(labelled, list(features)).score(
        described.select("*", *(column.alias(name) for name, column in features.items())))
    guess = F.when(F.col("allow_score") >= 0.5, "allow").otherwise("block")
    return scored.select("page_id", "url", "host", "path", "rule", F.coalesce("listed", guess).alias("verdict"),
                         "allow_score")


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule and verdict for the URL of every page."""
    return (judge_urls(read_table(spark, base_dir, "pages"))
            .select("page_id", "host", "path", "rule", "verdict", "allow_score"))
