"""Feature drift between two prediction dates: PSI, KS, approximate deciles, source coverage.

Distributions are reduced to value histograms first (one row per distinct value),
and cumulative shares come from range-partitioned running sums, so no feature's
values are ever gathered into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civix.functions.ordering import with_group_running_sums
from civix.risk.features import FEATURE_COLUMNS

DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))
HLL_LG_K = 14


def long_features(df: DataFrame, columns: tuple[str, ...] = FEATURE_COLUMNS) -> DataFrame:
    """(feature, value) rows, value as double and NULL kept."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])).alias("f")
    ).select("f.feature", "f.value")


def _histogram(long: DataFrame) -> DataFrame:
    return long.where(F.col("value").isNotNull()).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("cnt"))


def nearest_rank_edges(base_long: DataFrame, ps: tuple[float, ...] = DECILES) -> DataFrame:
    """Distinct nearest-rank percentiles per feature: the value at position ceil(p x n)."""
    hist = with_group_running_sums(_histogram(base_long), "feature", ["value"], {"cum": "cnt"})
    n = hist.groupBy("feature").agg(F.sum("cnt").alias("n"))
    with_n = hist.join(F.broadcast(n), "feature")
    hits = with_n.select("feature", "value", "cum", "cnt", "n", F.explode(F.array(*[F.lit(p) for p in ps])).alias("p"))
    k = F.ceil(F.col("p") * F.col("n"))
    return (hits.where((F.col("cum") - F.col("cnt") < k) & (k <= F.col("cum")))
            .select("feature", F.col("value").alias("edge")).distinct())


def drift_psi(base: DataFrame, curr: DataFrame, columns: tuple[str, ...] = FEATURE_COLUMNS) -> DataFrame:
    """PSI per feature on baseline decile bins plus a bin for missing values, and the null-share shift.

    If either side has no rows, the shift is null and the PSI compares the other side with equal shares.
    """
    b_long, c_long = long_features(base, columns), long_features(curr, columns)
    edges = (nearest_rank_edges(b_long).groupBy("feature").agg(F.array_sort(F.collect_list("edge")).alias("edges")))
    feats = base.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    edges = feats.join(edges, "feature", "left").select(
        "feature", F.coalesce("edges", F.array().cast("array<double>")).alias("edges"))
    e = F.broadcast(edges)

    def binned(long: DataFrame, side: str) -> DataFrame:
        b = F.when(F.col("value").isNull(), F.lit(-1)).otherwise(
            F.size(F.filter(F.col("edges"), lambda x: x < F.col("value"))))
        return (long.join(e, "feature").groupBy("feature", b.alias("bin"))
                .agg(F.count(F.lit(1)).alias(side)))

    grid = edges.select("feature", F.explode(F.sequence(F.lit(-1), F.size("edges"))).alias("bin"),
                        (F.size("edges") + 2).alias("n_bins"))
    counts = (grid.join(binned(b_long, "cb"), ["feature", "bin"], "left")
              .join(binned(c_long, "cc"), ["feature", "bin"], "left")
              .fillna(0, ["cb", "cc"]))
    totals = counts.groupBy("feature").agg(F.sum("cb").alias("nb"), F.sum("cc").alias("nc"),
                                          F.sum(F.when(F.col("bin") == -1, F.col("cb"))).alias("null_b"),
                                          F.sum(F.when(F.col("bin") == -1, F.col("cc"))).alias("null_c"))
    shares = counts.join(totals, "feature").select(
        "feature", "bin",
        ((F.col("cb") + 0.5) / (F.col("nb") + 0.5 * F.col("n_bins"))).alias("p"),
        ((F.col("cc") + 0.5) / (F.col("nc") + 0.5 * F.col("n_bins"))).alias("q"),
        (F.try_divide("null_c", "nc") - F.try_divide("null_b", "nb")).alias("null_shift"))
    return shares.groupBy("feature").agg(
        F.sum((F.col("q") - F.col("p")) * F.log(F.col("q") / F.col("p"))).alias("psi"),
        F.first("null_shift").alias("null_shift"))


def drift_ks(base: DataFrame, curr: DataFrame, columns: tuple[str, ...] = FEATURE_COLUMNS) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov distance per feature over non-null values."""
    hb = _histogram(long_features(base, columns)).withColumnRenamed("cnt", "cb")
    hc = _histogram(long_features(curr, columns)).withColumnRenamed("cnt", "cc")
    both = hb.join(hc, ["feature", "value"], "full_outer").fillna(0, ["cb", "cc"])
    run = with_group_running_sums(both, "feature", ["value"], {"sb": "cb", "sc": "cc"})
    n = both.groupBy("feature").agg(F.sum("cb").alias("n_base"), F.sum("cc").alias("n_curr"))
    d = run.join(F.broadcast(n), "feature").select(
        "feature", F.abs(F.try_divide("sb", "n_base") - F.try_divide("sc", "n_curr")).alias("d"))
    ks = d.groupBy("feature").agg(F.max("d").alias("ks"))
    feats = base.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    out = feats.join(n, "feature", "left").join(ks, "feature", "left")
    return out.select("feature", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
                      F.coalesce("n_curr", F.lit(0)).cast("long").alias("n_curr"),
                      F.when((F.col("n_base") > 0) & (F.col("n_curr") > 0), F.col("ks")).cast("double").alias("ks"))


def feature_quantiles_approx(features: DataFrame, columns: tuple[str, ...] = FEATURE_COLUMNS,
                             qs: tuple[float, ...] = DECILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles per feature; rank error at most 1/accuracy of n (mergeable sketches)."""
    long = long_features(features, columns).where(F.col("value").isNotNull())
    pct = long.groupBy("feature").agg(F.percentile_approx("value", list(qs), accuracy).alias("v"))
    feats = features.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    out = feats.join(pct, "feature", "left")
    return out.select("feature", F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("i", "q"), "v").select(
        "feature", F.col("q").cast("double"), F.element_at(F.col("v"), F.col("i") + 1).alias("value"))


def history_coverage_approx(history: DataFrame) -> DataFrame:
    """Per source and event month: exact event count and HLL estimate of distinct people."""
    month = F.trunc(F.col("event_ts").cast("date"), "month")
    return (history.groupBy("source", month.alias("month"))
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("person_id", HLL_LG_K)).alias("approx_persons")))


def psi_term(p: float, q: float) -> float:
    """One bin's PSI contribution (used by tests and small reports)."""
    return (q - p) * math.log(q / p)
