"""URL filter: host and path rules first, boosted trees for the rest.

Rules name a host (which covers its subdomains) and the beginning of a path;
the longest fitting rule decides. URLs that no rule covers are judged by
gradient-boosted trees on lexical features: lengths, depth, digit ratio,
character entropy, parameter counts, and how often URLs whose host has the same
last label are blocked. That share comes from all labelled URLs; the trees learn
from a sample of different ones, each weighted by how often it occurs. Everything
runs as DataFrame expressions and Spark ML, without Python on the executors.

Odd input: a NULL URL, or one without "://", has an empty host and path and
features of zero. If the labelled URLs hold one verdict only, that verdict
holds for every URL; without labelled URLs the verdict is "allow". An empty
table gives an empty result. Repeated rows get the same verdict. Other columns
of the input are kept, but for those with the name of a result.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundprep.llm.tables import corpus_table, kept

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

#: (rule, verdict): a host with its subdomains and the beginning of a path.
RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]

RESULTS = ["host", "path", "rule", "verdict", "blocked_score"]
FEATURES = ["url_length", "host_length", "path_length", "depth", "labels", "digit_ratio",
            "hyphens", "entropy", "parameters", "suffix_blocked"]


def url_parts(df: DataFrame, url: str = "url") -> DataFrame:
    """Adds ``host`` (lower case) and ``path``; both empty without "://"."""
    part = lambda i: F.coalesce(F.regexp_extract(url, URL_PARTS, i), F.lit(""))
    return df.withColumns({"host": F.translate(part(1), UPPER, LOWER), "path": part(2)})


def longest_rule(rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits host and path, as a struct of the rule and
    its verdict; NULL if none does."""
    found = F
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        host, slash, rest = rule.partition("/")
        fits = (((F.col("host") == host) | F.col("host").endswith("." + host))
                & F.col("path").startswith(slash + rest))
        found = found.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
    return found


def lexical_features(df: DataFrame, url: str = "url") -> DataFrame:
    """Adds every feature but ``suffix_blocked``, and ``suffix``, the host's last
    label."""
    text = F.coalesce(F.col(url), F.lit(""))
    n = F.length(text)
    count = lambda c, pattern: F.regexp_count(c, F.lit(pattern)).cast("double")
    shares = F.transform(F.array_distinct(F.split(text, "")),
                         lambda c: (n - F.length(F.replace(text, c, F.lit("")))) / n)
    entropy = F.aggregate(shares, F.lit(0.0), lambda s, p: s - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    return df.withColumns({
        "url_length": n.cast("double"), "host_length": F.length("host").cast("double"),
        "path_length": F.length("path").cast("double"), "depth": count(F.col("path"), "/"),
        "labels": count(F.col("host"), r"[^.]+"),
        "digit_ratio": F.when(n > 0, count(text, "[0-9]") / n).otherwise(0.0),
        "hyphens": count(F.col("host"), "-"),
        "entropy": F.when(n > 0, entropy).otherwise(0.0),
        "parameters": count(text, r"[?&][^=&#]+="),
        "suffix": F.substring_index("host", ".", -1),
    })


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] = RULES, training_rows: int = 20_000,
               trees: int = 16, depth: int = 4, seed: int = 7) -> DataFrame:
    """Adds host, path, rule, verdict and ``blocked_score`` to ``pages``,
    which has a ``url``. The trees learn from at most ``training_rows`` different
    URLs that a rule decides, those of the smallest hashes."""
    others = [c for c in pages.columns if c not in RESULTS]
    known = url_parts(pages.select(F.struct(*others).alias("page"), "url")).withColumn("found", longest_rule(rules))
    known = known.withColumns({"rule": F.col("found.rule"), "decided": F.col("found.verdict")}).drop("found")
    blocked = (F.col("decided") == "block").cast("double")
    labelled = known.where("decided IS NOT NULL")
    suffixes = kept(labelled.groupBy(F.substring_index("host", ".", -1).alias("suffix")).agg(
        F.count("*").alias("n"), F.sum(blocked).alias("n_blocked")), "url-suffixes")
    n, n_blocked = suffixes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("n_blocked"), F.lit(0.0))).first()
    result = lambda df, verdict, score: df.select(
        *[F.col("page")[c].alias(c) for c in others], "host", "path", "rule",
        F.coalesce("decided", verdict).alias("verdict"), score.alias("blocked_score"))
    if n_blocked in (0, n):
        only = "block" if n_blocked else "allow"
        return result(known, F.lit(only), F.lit(float(only == "block")))
    overall = n_blocked / n
    suffixes = suffixes.select("suffix", ((F.col("n_blocked") + 10 * overall) / (F.col("n") + 10)).alias("suffix_blocked"))

    def vectors(df: DataFrame) -> DataFrame:
        df = lexical_features(df).join(suffixes, "suffix", "left").fillna(overall, ["suffix_blocked"])
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df)

    sample = (labelled.groupBy("url", "host", "path", "decided").agg(F.count("*").cast("double").alias("weight"))
              .orderBy(F.xxhash64(F.lit(seed), "url"), "url").limit(training_rows).withColumn("label", blocked))
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=seed, weightCol="weight").fit(
        vectors(kept(sample, "url-labels")).select("features", "label", "weight").coalesce(1))
    return result(model.transform(vectors(known)), F.when(F.col("prediction") == 1, "block").otherwise("allow"),
                  F.element_at(vector_to_array("probability"), 2))


def url_filter_job(spark: SparkSession, base: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(corpus_table(spark, base, "pages").select("page_id", "url")).drop("url")
