"""Yearly salary forecasts: straight line, quadratic, naive carry-forward and Holt
linear exponential smoothing.

Every forecast fits the *yearly means* of a series, each year weighted equally.
The only pass over fact rows is one grouped mean per (series, year), reduced
map-side before its shuffle; everything after works on a handful of rows per
series and is written as column expressions (``regr_*`` aggregates, power sums,
an ``aggregate`` fold), so any number of series fit in the same job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlens.functions.columns import LEVEL_CODES, skill_items

_OUT = ["work_year", "actual", "predicted", "is_forecast"]


def yearly_means(salaries: DataFrame, by: Sequence[str] = (), value: str = "salary_in_usd",
                 year: str = "work_year") -> DataFrame:
    """(by..., work_year, actual): mean of the non-NULL values per series and year present."""
    return (salaries.where(F.col(value).isNotNull())
            .groupBy(*by, F.col(year).alias("work_year"))
            .agg(F.avg(value).alias("actual")))


def _level_series(salaries: DataFrame) -> DataFrame:
    return salaries.where(F.col("experience_level").isin(*LEVEL_CODES))


def _with_future(means: DataFrame, by: list[str], horizon: int) -> DataFrame:
    """The observed years plus ``horizon`` forecast years after each series' last year."""
    last = means.groupBy(*by).agg(F.max("work_year").alias("_last"))
    future = last.select(*by, F.explode(F.sequence(F.col("_last") + 1, F.col("_last") + horizon)).alias("work_year"))
    return (means.withColumn("is_forecast", F.lit(False))
            .unionByName(future.select(*by, "work_year", F.lit(None).cast("double").alias("actual"),
                                       F.lit(True).alias("is_forecast"))))


def _r2(actual: Column, fitted: Column, by: list[str]) -> Column:
    """1 - SS_res / SS_tot over the observed years of each series; NULL when they are all equal."""
    w = Window.partitionBy(*by)
    ss_res = F.sum((actual - fitted) * (actual - fitted)).over(w)
    mean = F.avg(actual).over(w)
    ss_tot = F.sum((actual - mean) * (actual - mean)).over(w)
    # The mean of equal values can be off by a rounding step, so constancy is not read from SS_tot.
    return F.when(F.min(actual).over(w) < F.max(actual).over(w), F.lit(1.0) - ss_res / ss_tot)


def linear_forecast(salaries: DataFrame, horizon: int = 2, by: Sequence[str] = ()) -> DataFrame:
    """Least-squares line through the yearly means: fitted values, ``horizon``
    projected years and in-sample R squared (NULL for constant means or < 2 years)."""
    by = list(by)
    return _linear_from_means(yearly_means(salaries, by), by, horizon)


def _linear_from_means(means: DataFrame, by: list[str], horizon: int) -> DataFrame:
    coef = means.groupBy(*by).agg(F.regr_slope("actual", "work_year").alias("_b"),
                                  F.regr_intercept("actual", "work_year").alias("_a"))
    rows = _with_future(means, by, horizon)
    rows = rows.join(coef, by) if by else rows.crossJoin(coef)
    rows = rows.withColumn("predicted", F.col("_a") + F.col("_b") * F.col("work_year"))
    obs_fit = F.when(~F.col("is_forecast"), F.col("predicted"))
    return (rows.withColumn("r2", _r2(F.col("actual"), obs_fit, by))
            .select(*by, *_OUT, "r2"))


def skill_demand_forecast(postings: DataFrame, horizon: int = 2, min_years: int = 2) -> DataFrame:
    """Straight-line forecast of yearly mentions of each listed tool skill.

    Mentions are skill-list items per UTC posting year (repeats counted, as in
    the skill lists); a skill needs mentions in ``min_years`` years. Every year from
    the first to the last of the postings counts, with 0 where a skill is not listed.
    Output per skill and year: actual mentions, fitted or projected mentions, R squared.
    Counting is one grouped aggregate on (skill, year), reduced map-side.
    """
    counts = (postings.select(F.explode(skill_items("extracted_skills")).alias("skill"),
                              F.year("posted_at").alias("work_year"))
              .groupBy("skill", "work_year").agg(F.count(F.lit(1)).cast("double").alias("actual")))
    counts = counts.where("work_year IS NOT NULL")
    span = postings.agg(F.min(F.year("posted_at")).alias("_from"), F.max(F.year("posted_at")).alias("_to"))
    enough = counts.groupBy("skill").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_years)
    years = enough.crossJoin(F.broadcast(span)).select("skill", F.explode(F.sequence("_from", "_to")).alias("work_year"))
    filled = (years.join(counts, ["skill", "work_year"], "left")
              .select("skill", "work_year", F.coalesce("actual", F.lit(0.0)).alias("actual")))
    return _linear_from_means(filled, ["skill"], horizon)


def forecast_by_level(salaries: DataFrame, horizon: int = 2) -> DataFrame:
    """The straight-line forecast for each of EN, MI, SE, EX with means in at least 2 years."""
    means = yearly_means(_level_series(salaries), ["experience_level"])
    enough = (means.groupBy("experience_level").agg(F.count("*").alias("_n"))
              .where(F.col("_n") >= 2).select("experience_level"))
    return _linear_from_means(means.join(enough, "experience_level", "left_semi"), ["experience_level"], horizon)


def quadratic_forecast(salaries: DataFrame, horizon: int = 2, by: Sequence[str] = ()) -> DataFrame:
    """Least-squares polynomial of degree 2 in the year through the yearly means.

    The year is centred on each series' mean year before the power sums are
    taken, which keeps the 3x3 normal equations well conditioned; they are
    solved in closed form (Cramer's rule). Fewer than 3 years: NULL fit.
    """
    by = list(by)
    means = yearly_means(salaries, by)
    x = F.col("work_year") - F.col("_xbar")
    centred = means.withColumn("_xbar", F.avg("work_year").over(Window.partitionBy(*by)))
    sums = centred.groupBy(*by).agg(
        F.count("*").alias("n"), F.first("_xbar").alias("_xbar"),
        F.sum(x).alias("s1"), F.sum(x * x).alias("s2"), F.sum(x * x * x).alias("s3"),
        F.sum(x * x * x * x).alias("s4"),
        F.sum("actual").alias("t0"), F.sum(x * F.col("actual")).alias("t1"),
        F.sum(x * x * F.col("actual")).alias("t2"))
    n, s1, s2, s3, s4, t0, t1, t2 = (F.col(c) for c in ("n", "s1", "s2", "s3", "s4", "t0", "t1", "t2"))
    det = n * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2)
    ok = (n >= 3) & (det != 0)
    c0 = F.when(ok, (t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2)) / det)
    c1 = F.when(ok, (n * (t1 * s4 - t2 * s3) - t0 * (s1 * s4 - s3 * s2) + s2 * (s1 * t2 - t1 * s2)) / det)
    c2 = F.when(ok, (n * (s2 * t2 - s3 * t1) - s1 * (s1 * t2 - s2 * t1) + t0 * (s1 * s3 - s2 * s2)) / det)
    coef = sums.select(*by, "_xbar", c0.alias("_c0"), c1.alias("_c1"), c2.alias("_c2"))
    rows = _with_future(means, by, horizon)
    rows = rows.join(coef, by) if by else rows.crossJoin(coef)
    xc = F.col("work_year") - F.col("_xbar")
    rows = rows.withColumn("predicted", F.col("_c0") + F.col("_c1") * xc + F.col("_c2") * xc * xc)
    obs_fit = F.when(~F.col("is_forecast"), F.col("predicted"))
    return rows.withColumn("r2", _r2(F.col("actual"), obs_fit, by)).select(*by, *_OUT, "r2")


def naive_forecast(salaries: DataFrame, horizon: int = 2, by: Sequence[str] = ()) -> DataFrame:
    """Carry the previous yearly mean forward: each observed year is predicted by
    the year present before it, every forecast year by the last year present."""
    by = list(by)
    means = yearly_means(salaries, by)
    rows = _with_future(means, by, horizon)
    w = Window.partitionBy(*by).orderBy("work_year")
    last_obs = F.last(F.col("actual"), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, -1))
    return rows.withColumn("predicted", last_obs).select(*by, *_OUT)


# Holt linear exponential smoothing -----------------------------------------

# Smoothing parameters searched for both the level (alpha) and the trend (beta):
# 0.1, 0.2, ..., 0.9.
_GRID_STEPS = range(1, 10)
# Rounding of a squared error, relative to the square of the largest value.
_TIE = 1e-14


def _holt_fold(ys: Column, alpha: Column, beta: Column) -> Column:
    """Run Holt's recursions over the array ``ys`` (length >= 2).

    Returns struct(l, b, sse, preds): final level and trend, the squared
    one-step errors summed over t >= 3, and the one-step predictions for
    t = 1..n (NULL at t = 1).
    """
    n = F.size(ys)
    init = F.struct(F.element_at(ys, 1).alias("l"),
                    (F.element_at(ys, 2) - F.element_at(ys, 1)).alias("b"),
                    F.lit(0.0).alias("sse"),
                    F.array(F.lit(None).cast("double")).alias("preds"))
    steps = F.arrays_zip(F.sequence(F.lit(2), n).alias("t"), F.slice(ys, 2, n).alias("y"))

    def step(acc, e):
        pred = acc["l"] + acc["b"]
        err = F.when(e["t"] >= 3, (e["y"] - pred) * (e["y"] - pred)).otherwise(F.lit(0.0))
        level = alpha * e["y"] + (F.lit(1.0) - alpha) * pred
        trend = beta * (level - acc["l"]) + (F.lit(1.0) - beta) * acc["b"]
        return F.struct(level.alias("l"), trend.alias("b"), (acc["sse"] + err).alias("sse"),
                        F.concat(acc["preds"], F.array(pred)).alias("preds"))

    return F.aggregate(steps, init, step)


def smoothing_forecast(salaries: DataFrame, horizon: int = 2) -> DataFrame:
    """Holt's linear method on the yearly means of all rows ('ALL') and of each
    of EN, MI, SE, EX, with alpha and beta chosen from a 0.1..0.9 grid by the
    least squared one-step error over t >= 3 (ties: smaller alpha, then beta; errors
    that differ by rounding only are ties).

    Each series is a short array of yearly means (one element per year), so it
    is collected per series; the 81-point grid is a fixed-size broadcast.
    """
    spark = salaries.sparkSession
    every = yearly_means(salaries).withColumn("series", F.lit("ALL"))
    levels = (yearly_means(_level_series(salaries), ["experience_level"])
              .withColumnRenamed("experience_level", "series"))
    means = every.unionByName(levels)
    series = (means.groupBy("series")
              .agg(F.array_sort(F.collect_list(F.struct("work_year", "actual"))).alias("pts"))
              .where(F.size("pts") >= 2)
              .select("series", F.col("pts.work_year").alias("years"), F.col("pts.actual").alias("ys")))
    grid = F.broadcast(spark.createDataFrame(
        [(a, c) for a in _GRID_STEPS for c in _GRID_STEPS], "ia int, ic int")
        .select((F.col("ia") / 10.0).alias("alpha"), (F.col("ic") / 10.0).alias("beta")))
    fits = (series.crossJoin(grid)
            .withColumn("fit", _holt_fold(F.col("ys"), F.col("alpha"), F.col("beta"))))
    rounding = F.lit(_TIE) * F.pow(F.array_max(F.transform("ys", F.abs)), 2)
    least = F.min("fit.sse").over(Window.partitionBy("series"))
    best = (fits.withColumn("_least", least).where(F.col("fit.sse") <= F.col("_least") + rounding)
            .groupBy("series")
            .agg(F.min_by(F.struct("years", "ys", "alpha", "beta", "fit"), F.struct("alpha", "beta")).alias("w"))
            .select("series", "w.*"))
    observed = best.select(
        "series", "alpha", "beta",
        F.explode(F.arrays_zip(F.col("years").alias("work_year"), F.col("ys").alias("actual"),
                               F.col("fit.preds").alias("predicted"))).alias("p"))
    observed = observed.select("series", "p.work_year", "p.actual", "p.predicted",
                               F.lit(False).alias("is_forecast"), "alpha", "beta")
    ahead = best.select("series", "alpha", "beta", F.element_at("years", -1).alias("_last"),
                        F.col("fit.l").alias("_l"), F.col("fit.b").alias("_b"),
                        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    ahead = ahead.select("series", (F.col("_last") + F.col("h")).alias("work_year"),
                         F.lit(None).cast("double").alias("actual"),
                         (F.col("_l") + F.col("h") * F.col("_b")).alias("predicted"),
                         F.lit(True).alias("is_forecast"), "alpha", "beta")
    return observed.unionByName(ahead)
