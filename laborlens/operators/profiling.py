"""Profiling, distributions, encodings and correlations of the fact tables.

Where a chart needs numbers over the whole table (bins, density, quartiles),
the values are first counted per distinct value, so the heavy work is a
partially aggregated group-by and everything after it runs on the (bounded)
set of distinct values.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborlens.functions.columns import LEVEL_CODES, LEVEL_RANKS, SIZE_RANKS, encode, pct
from laborlens.functions.plan import numbered_top, scalars
from laborlens.functions.ranks import percentiles

CORRELATION_FEATURES = ("salary_in_usd", "work_year", "remote_ratio", "experience_rank",
                        "company_size_rank", "is_remote")


def column_profile(df: DataFrame) -> DataFrame:
    """Name, Spark SQL type, position and non-NULL count of every column."""
    counts = df.agg(F.count("*").alias("__total"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"__c{i}") for i, f in enumerate(df.schema.fields)])
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.lit(i + 1).alias("position"), F.col(f"__c{i}").alias("non_null_count"),
                        F.col("__total").alias("total_rows"))
               for i, f in enumerate(df.schema.fields)]
    return counts.select(F.inline(F.array(*entries)))


def missing_share(df: DataFrame) -> DataFrame:
    """NULL share of every column that has any NULL, as a fraction."""
    shares = df.agg(*[F.avg(F.col(f"`{c}`").isNull().cast("double")).alias(f"__m{i}")
                      for i, c in enumerate(df.columns)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"__m{i}").alias("missing_share"))
               for i, c in enumerate(df.columns)]
    return shares.select(F.inline(F.array(*entries))).where(F.col("missing_share") > 0)


def histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Equal-width bins from min to max (last bin closed), empty bins included."""
    x = F.col(column).cast("double")
    lo, hi = scalars(df, F.min(x), F.max(x))
    if lo is None:
        return df.sparkSession.createDataFrame([], "bin int, bin_start double, bin_end double, count bigint")
    w = (hi - lo) / bins
    b = F.lit(1) if w == 0 else F.least(F.floor((x - F.lit(lo)) / F.lit(w)).cast("int") + 1, F.lit(bins))
    counts = df.where(x.isNotNull()).groupBy(b.alias("bin")).agg(F.count("*").alias("n"))
    folded = counts.agg(F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("m"))
    i = F.col("bin")
    return (folded.select("m", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
            .select(i.cast("int").alias("bin"),
                    (F.lit(lo) + (i - 1) * F.lit(w)).alias("bin_start"),
                    (F.lit(lo) + i * F.lit(w)).alias("bin_end"),
                    F.coalesce(F.element_at("m", i), F.lit(0).cast("bigint")).alias("count")))


def density_curve(df: DataFrame, column: str, grid: int = 200, bins: int = 50) -> DataFrame:
    """Gaussian kernel density on ``grid`` points from min to max, Scott-style bandwidth
    ``s * n^(-1/5)``, plus the density scaled to counts of a ``bins``-bin histogram.

    Values are counted per distinct value; each distinct value then contributes
    to every grid point through a generator (no join), and the per-point sums are
    partially aggregated, so the shuffle carries ``grid`` rows per task.
    """
    x = F.col(column).cast("double")
    n, s, lo, hi = scalars(df.where(x.isNotNull()), F.count("*"), F.stddev_samp(x), F.min(x), F.max(x))
    schema = "k int, grid_value double, density double, scaled_count double"
    if not n or n < 2 or s is None or s <= 0:
        return df.sparkSession.createDataFrame([], schema)
    h = s * n ** (-1 / 5)
    step = (hi - lo) / (grid - 1)
    values = df.where(x.isNotNull()).groupBy(x.alias("v")).agg(F.count("*").alias("c"))
    k = F.col("k")
    g = F.lit(lo) + (k - 1) * F.lit(step)
    contrib = (values.select("v", "c", F.explode(F.sequence(F.lit(1), F.lit(grid))).alias("k"))
               .groupBy("k")
               .agg(F.sum(F.col("c") * F.exp(-F.pow(g - F.col("v"), 2) / F.lit(2 * h * h))).alias("s")))
    density = F.col("s") / F.lit(n * h * math.sqrt(2 * math.pi))
    return contrib.select(k.cast("int").alias("k"), g.alias("grid_value"), density.alias("density"),
                          (density * F.lit(n * (hi - lo) / bins)).alias("scaled_count"))


def box_stats(df: DataFrame, value: str, by: str, accuracy: int | None = None) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outlier count per group.

    Values are counted per (group, value) first; the exact percentiles are spread
    over tasks (``functions.ranks``), and the whiskers are a second aggregate
    over the same counted table joined to the per-group quartiles. With
    ``accuracy`` the quartiles come from Spark's quantile sketch over the raw
    values (bounded memory per group, rank error at most n / accuracy).
    """
    v = F.col(value).cast("double")
    kept = df.where(F.col(by).isNotNull() & F.col(value).isNotNull())
    counted = kept.groupBy(by, v.alias("v")).agg(F.count("*").alias("c"))
    if accuracy:
        quart = (kept.groupBy(by)
                 .agg(F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).cast("array<double>").alias("q"),
                      F.count(F.lit(1)).alias("n"))
                 .select(by, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                         F.col("q")[2].alias("q3")))
    else:
        quart = (percentiles(counted, by, (0.25, 0.5, 0.75))
                 .select(by, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                         F.col("q")[2].alias("q3")))
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    whiskers = (counted.join(quart.select(by, "q1", "q3"), by)
                .groupBy(by)
                .agg(F.min(F.when(F.col("v") >= lo, F.col("v"))).alias("whisker_low"),
                     F.max(F.when(F.col("v") <= hi, F.col("v"))).alias("whisker_high"),
                     F.sum(F.when((F.col("v") < lo) | (F.col("v") > hi), F.col("c")).otherwise(0))
                     .alias("outliers")))
    return (quart.join(whiskers, by)
            .select(by, "n", "q1", "median", "q3", (F.col("q3") - F.col("q1")).alias("iqr"),
                    "whisker_low", "whisker_high", F.col("outliers").cast("bigint").alias("outliers")))


def top_categories(df: DataFrame, column: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent non-NULL values, ties by value, numbered 1..n."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("count"))
    return numbered_top(counts, [F.desc("count"), F.asc(column)], n).select("position", column, "count")


def yearly_trends(salaries: DataFrame) -> DataFrame:
    """Rows, mean salary and mean remote ratio per year."""
    return (salaries.groupBy("work_year")
            .agg(F.count("*").alias("postings"), F.avg("salary_in_usd").alias("avg_salary"),
                 F.avg("remote_ratio").alias("avg_remote_ratio")))


def experience_mix(salaries: DataFrame) -> DataFrame:
    """Per year, percent of rows at EN, MI, SE and EX among rows with any level."""
    lvl = F.col("experience_level")
    agg = (salaries.where(lvl.isNotNull()).groupBy("work_year")
           .agg(F.count("*").alias("_den"), *[F.count_if(lvl == c).alias(f"_{c}") for c in LEVEL_CODES]))
    return agg.select("work_year", *[pct(F.col(f"_{c}"), F.col("_den")).alias(c.lower()) for c in LEVEL_CODES])


def encode_features(salaries: DataFrame) -> DataFrame:
    """Ordinal level and size codes and a full-remote flag for every row."""
    return salaries.select(
        "record_id", "reported_at", "work_year", "salary_in_usd", "remote_ratio",
        encode("experience_level", LEVEL_RANKS).alias("experience_rank"),
        encode("company_size", SIZE_RANKS).alias("company_size_rank"),
        F.when(F.col("remote_ratio") == 100, 1).otherwise(0).cast("int").alias("is_remote"))


def _pearson(y, x):
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def correlation_matrix(df: DataFrame, features=CORRELATION_FEATURES, target: str | None = None) -> DataFrame:
    """Pearson r for every ordered pair of features over pairwise-complete rows.

    One aggregate pass computes the co-moments of every unordered pair; the
    result is mirrored, and the diagonal is 1 where the feature varies. With a
    ``target``, only its own pairs are computed and returned.
    """
    feats = list(features)
    cols = {f: F.col(f).cast("double") for f in feats}
    aggs = []
    for i, a in enumerate(feats):
        aggs += [F.regr_count(cols[a], cols[a]).alias(f"n_{i}_{i}"),
                 F.regr_sxx(cols[a], cols[a]).alias(f"v_{i}")]
    for (i, a), (j, b) in combinations(enumerate(feats), 2):
        if target and target not in (a, b):
            continue
        aggs += [F.regr_count(cols[b], cols[a]).alias(f"n_{i}_{j}"), _pearson(cols[b], cols[a]).alias(f"r_{i}_{j}")]
    one = df.agg(*aggs)
    entries = []
    for i, a in enumerate(feats):
        for j, b in enumerate(feats):
            if target and a != target:
                continue
            if i == j:
                n, r = F.col(f"n_{i}_{i}"), F.when((F.col(f"n_{i}_{i}") >= 2) & (F.col(f"v_{i}") > 0), F.lit(1.0))
            else:
                lo_, hi_ = min(i, j), max(i, j)
                n, r = F.col(f"n_{lo_}_{hi_}"), F.col(f"r_{lo_}_{hi_}")
            entries.append(F.struct(F.lit(a).alias("feature_1"), F.lit(b).alias("feature_2"),
                                    n.cast("bigint").alias("n"),
                                    F.when(n >= 2, r).cast("double").alias("correlation")))
    return one.select(F.inline(F.array(*entries)))


def salary_drivers(correlations: DataFrame, target: str = "salary_in_usd") -> DataFrame:
    """The target's correlations, strongest positive first (NULL last), ties by feature."""
    w = Window.orderBy(F.desc_nulls_last("correlation"), F.asc("feature"))
    return (correlations.where(F.col("feature_1") == target)
            .select(F.col("feature_2").alias("feature"), "correlation")
            .withColumn("position", F.row_number().over(w))
            .select("position", "feature", "correlation"))


def rating_salary_fit(postings: DataFrame) -> DataFrame:
    """Pearson r and the least-squares line of salary (thousands) on company rating."""
    x, y = F.col("rating"), F.col("avg_salary_k")
    fit = postings.where(x.isNotNull() & y.isNotNull()).agg(
        F.count("*").alias("n"), F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"), F.avg(x).alias("mx"), F.avg(y).alias("my"))
    slope = F.when((F.col("n") >= 2) & (F.col("sxx") > 0), F.col("sxy") / F.col("sxx"))
    return fit.select("n",
                      F.when((F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
                             F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))).alias("pearson_r"),
                      slope.alias("slope"), (F.col("my") - slope * F.col("mx")).alias("intercept"))
