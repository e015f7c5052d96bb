"""What a job should pay: boosted trees learned from earlier years, set against the latest year's salaries."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlens.functions.plan import scalars, written

FEATURES = ("job_title", "role", "experience_level", "employment_type", "employee_residence", "company_location",
            "company_size", "remote_ratio")
# A value seen this often counts half by its own mean, half by the overall one.
PRIOR = 20
TREES, DEPTH = 12, 5


def _value(name: str) -> Column:
    """A value's name, without regard to case and outer spaces; NULL is a value too."""
    return F.coalesce(F.lower(F.trim(F.col(name).cast("string"))), F.lit(""))


def _encoded(jobs: DataFrame, pay: DataFrame, overall: float) -> DataFrame:
    """``jobs`` with each feature replaced by what its value pays, as far as known."""
    for name in FEATURES:
        known = pay.where(F.col("feature") == name).select(F.col("value").alias(name), F.col("pays").alias(f"{name}_pays"))
        jobs = jobs.join(known, name, "left").withColumn(f"{name}_pays", F.coalesce(f"{name}_pays", F.lit(overall)))
    return VectorAssembler(inputCols=[f"{name}_pays" for name in FEATURES], outputCol="features").transform(jobs)


def salary_benchmark(salaries: DataFrame, trees: int = TREES, depth: int = DEPTH, seed: int = 42) -> DataFrame:
    """(record_id, salary_in_usd, expected_usd, gap_pct) for each record of the latest year.

    ``salaries`` has one row per record. The model learns the logarithm of pay from all
    earlier years; without a positive salary in them there is no result. Every feature's
    value stands for the mean pay of the jobs that have it, drawn towards the overall mean
    where these are few, so NULLs and values not seen before need no special case. The
    general rise in pay is taken out before learning and carried on to the latest year.

    Records that agree in all features and the year are one weighted row for the trees, so
    what they are fitted to grows with the kinds of jobs, not with the records.
    """
    spark = salaries.sparkSession
    (latest,) = scalars(salaries, F.max("work_year"))
    year, log_pay = F.col("work_year"), F.log(F.when(F.col("salary_in_usd") > 0, F.col("salary_in_usd")))
    rows = salaries.select("record_id", "work_year", "salary_in_usd", *[_value(name).alias(name) for name in FEATURES])
    known = rows.where(year < F.lit(latest)).withColumn("y", log_pay).where(F.col("y").isNotNull())
    kinds = written(known.groupBy("work_year", *FEATURES).agg(F.sum("y").alias("y"), F.count(F.lit(1)).alias("n")),
                    "benchmark_kinds")

    x = year - F.lit(latest)
    n, total, sx, sxx, sxy = scalars(kinds, F.sum("n"), F.sum("y"), F.sum(x * F.col("n")), F.sum(x * x * F.col("n")),
                                     F.sum(x * F.col("y")))
    if not n:
        return spark.createDataFrame([], "record_id bigint, salary_in_usd bigint, expected_usd double, gap_pct double")
    spread = n * sxx - sx * sx
    rise = (n * sxy - sx * total) / spread if spread else 0.0
    overall = (total - rise * sx) / n  # mean pay at the level of the latest year
    level = kinds.withColumn("y", F.col("y") - F.lit(rise) * x * F.col("n"))
    values = F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).alias("value")) for name in FEATURES])
    pay = written(level.select("n", "y", F.explode(values).alias("v")).groupBy("v.feature", "v.value")
                  .agg(((F.sum("y") + PRIOR * overall) / (F.sum("n") + PRIOR)).alias("pays")), "benchmark_pay")

    learned = _encoded(level, pay, overall).select("features", (F.col("y") / F.col("n")).alias("label"),
                                                   F.col("n").cast("double").alias("n"))
    model = GBTRegressor(maxIter=trees, maxDepth=depth, stepSize=0.3, weightCol="n", seed=seed,
                         predictionCol="log_pay").fit(learned)
    expected = F.exp("log_pay")
    return (model.transform(_encoded(rows.where(year == F.lit(latest)), pay, overall))
            .select("record_id", "salary_in_usd", expected.alias("expected_usd"),
                    (F.lit(100.0) * (F.col("salary_in_usd") / expected - 1)).alias("gap_pct")))
