"""URL filtering: a rule list first, and boosted trees over lexical features for every other address."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civix.llm.shared import bounded_sample, match, store

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
FEATURES = ["url_length", "host_length", "path_length", "host_depth", "path_depth", "digit_ratio", "entropy",
            "parameters", "hyphens", "suffix_share"]

#: Labelled sites that a suffix's share is smoothed with.
SMOOTHING = 5

#: Groups of sites; a site's suffix share comes from the other groups only.
FOLDS = 5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty when it is null or has no ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, _PARTS, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, _PARTS, 2)


def apply_rules(urls: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Add host, path, ``rule`` and ``ruled``, the verdict of the longest of ``rules`` (host, path, verdict) that fits, else nulls.

    A rule fits its host and all subdomains when the address's path starts with the rule's. The list becomes part of the plan, so keep it short.
    """
    host, path = host_and_path(F.col("url"))
    urls = urls.drop("host", "path", "rule", "ruled").withColumns({"host": host, "path": path})
    found = F.lit(None).cast("struct<rule:string,ruled:string>")
    for site, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == site) | F.col("host").endswith(f".{site}")) & F.col("path").startswith(start)
        found = F.when(fits, F.struct(F.lit(site + start).alias("rule"), F.lit(verdict).alias("ruled"))).otherwise(found)
    return urls.withColumn("_found", found).select("*", "_found.*").drop("_found")


def _lexical(urls: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))

    def count(text: Column, char: Column) -> Column:
        return F.length(text) - F.length(F.replace(text, char, F.lit("")))

    def term(char: Column) -> Column:
        share = count(url, char) / size
        return share * F.log2(share)

    entropy = F.aggregate(F.array_remove(F.array_distinct(F.split(url, "")), ""), F.lit(0.0), lambda total, char: total - term(char))
    return urls.withColumns({
        "url_length": F.length(url), "host_length": F.length("host"), "path_length": F.length("path"),
        "host_depth": count(F.col("host"), F.lit(".")), "path_depth": count(F.col("path"), F.lit("/")),
        "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / size, "entropy": entropy,
        "parameters": count(url, F.lit("&")) + F.when(url.contains("?"), 1).otherwise(0), "hyphens": count(url, F.lit("-")),
        "suffix": F.substring_index("host", ".", -1), "site": F.substring_index("host", ".", -2)})


def judge_urls(urls: DataFrame, rules: Sequence[tuple[str, str, str]], max_training_rows: int = 20_000) -> DataFrame:
    """All columns of ``urls`` with host, path, rule, block_score and verdict (``block`` or ``allow``).

    The rules' verdicts are the labels. The trees learn from at most about ``max_training_rows`` different addresses.
    A suffix's share of blocked sites counts every labelled site once, and leaves out the group of sites that the
    address itself belongs to, so that no row is judged by its own label. An address that no rule fits is blocked when its score is over a half. A null
    address has an empty host and is scored like any other. When the labelled addresses all have one verdict, that
    is the verdict of the rest, and without labels they are allowed. Input columns with the names of new ones are replaced.
    """
    given = [c for c in urls.columns if c not in ("host", "path", "rule", "block_score", "verdict")]
    rows = apply_rules(urls.select([F.col(c).alias(f"in_{c}") for c in given] + ["url"]), rules)
    rows = _lexical(rows)
    labelled = rows.where(F.col("ruled").isNotNull()).withColumn("label", (F.col("ruled") == "block").cast("double"))
    counts = store(rows.groupBy("suffix", "site").agg(F.count(F.lit(1)).alias("copies"), F.count("ruled").alias("n"), F.count(F.when(F.col("ruled") == "block", 1)).alias("blocked")), "sites")
    counts = counts.select("suffix", "site", "copies", F.try_divide("blocked", "n").alias("share"), F.pmod(F.xxhash64("site"), F.lit(FOLDS)).alias("fold"))
    total, n, blocked = [x or 0 for x in counts.agg(F.sum("copies"), F.count("share"), F.sum("share")).first()]
    usual = blocked / n if n else 0.0
    folds = counts.groupBy("suffix", "fold").agg(F.count("share").alias("n"), F.coalesce(F.sum("share"), F.lit(0.0)).alias("blocked"))
    whole = folds.groupBy("suffix").agg(F.sum("n").alias("all_n"), F.sum("blocked").alias("all_blocked"))
    shares = folds.join(whole, "suffix").select("suffix", "fold", (
        (F.col("all_blocked") - F.col("blocked") + F.lit(SMOOTHING * usual)) / (F.col("all_n") - F.col("n") + F.lit(SMOOTHING))).alias("suffix_share"))
    sites = store(counts.join(shares, ["suffix", "fold"]).select("suffix", "site", "copies", "suffix_share"), "shares")

    def assembled(df: DataFrame) -> DataFrame:
        df = match(df, sites, ["suffix", "site"], "inner", "copies", total)
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df)

    if 0 < blocked < n:
        training = store(assembled(bounded_sample(labelled, ["url"], max_training_rows)).select("features", "label"), "labelled")
        model: GBTClassificationModel = GBTClassifier(maxIter=15, maxDepth=4, seed=7).fit(training)
        rows = model.transform(assembled(rows)).withColumn("block_score", vector_to_array("probability")[1])
    else:
        rows = rows.withColumn("block_score", F.lit(float(usual)))
    learnt = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
    return rows.select([F.col(f"in_{c}").alias(c) for c in given] + ["host", "path", "rule", "block_score", F.coalesce("ruled", learnt).alias("verdict")])
