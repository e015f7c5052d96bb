"""Dashboard measures: totals, averages, percentiles and year-over-year growth.

Each measure is an aggregate. Several independent one-row aggregates are
combined by stacking them (union) and taking one aggregate over the stack, so
no result is ever built by joining one-row tables to each other.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlens.functions.columns import growth
from laborlens.functions.plan import scalars, written
from laborlens.functions.ranks import percentiles


QUARTILES = (0.5, 0.25, 0.75)
SLICERS = ("work_year", "experience_level", "company_size")


def sliced_salary_measures(salaries: DataFrame, accuracy: int | None = None) -> DataFrame:
    """Salary measures for every combination of year, level and size slicers, 'all' included.

    Level and size are upper-cased so the slicers ignore case. Rows are first
    counted per distinct (year, level, size, salary), which combines inside every
    map task; these counted tuples (not the raw rows) are then expanded into the
    eight groupings. Percentiles are exact and spread over tasks (see
    ``functions.ranks``). With ``accuracy`` they come from Spark's mergeable
    quantile sketch over the raw rows instead (rank error at most n / accuracy,
    values taken from the data rather than interpolated).
    """
    usd = F.col("salary_in_usd")
    rows = salaries.select("work_year", F.upper("experience_level").alias("experience_level"),
                           F.upper("company_size").alias("company_size"), "salary_in_usd")
    all_of = [F.grouping(c).alias(f"_{c}") for c in SLICERS]
    if accuracy:
        measured = rows.cube(*SLICERS).agg(
            *all_of, F.count(F.lit(1)).alias("total_postings"), F.avg(usd).alias("avg_salary"),
            F.percentile_approx(usd, list(QUARTILES), accuracy).cast("array<double>").alias("q"))
    else:
        counted = rows.groupBy(*SLICERS, "salary_in_usd").agg(F.count(F.lit(1)).alias("c"))
        sets = [[c for i, c in enumerate(SLICERS) if chosen >> i & 1] + ["salary_in_usd"] for chosen in range(8)]
        grouped = written(counted.groupingSets(sets, *SLICERS, "salary_in_usd").agg(*all_of, F.sum("c").alias("c"))
                          .select(F.struct(*SLICERS, *[f"_{c}" for c in SLICERS]).alias("slice"), usd.alias("v"), "c"),
                          "sliced_salaries")
        mean = F.sum(F.col("v").cast("double") * F.col("c")) / F.sum(F.when(F.col("v").isNotNull(), F.col("c")))
        totals = grouped.groupBy("slice").agg(F.sum("c").alias("total_postings"), mean.alias("avg_salary"))
        measured = totals.join(percentiles(grouped, "slice", QUARTILES), "slice", "left").select("slice.*", "*")
    return measured.select(
        *SLICERS, (F.col("_work_year") == 1).alias("year_all"), (F.col("_experience_level") == 1).alias("level_all"),
        (F.col("_company_size") == 1).alias("size_all"), F.col("total_postings").cast("bigint"), "avg_salary",
        *[F.col("q")[i].alias(name) for i, name in enumerate(("median_salary", "salary_p25", "salary_p75"))])


def distinct_entity_counts(postings: DataFrame, listings: DataFrame) -> DataFrame:
    """Distinct companies in postings and distinct city names in listings, in one row."""
    stacked = (postings.select(F.col("company").alias("company"), F.lit(True).alias("_p"),
                               F.lit(None).cast("string").alias("city"))
               .unionByName(listings.select(F.lit(None).cast("string").alias("company"),
                                            F.lit(False).alias("_p"), F.col("city"))))
    comp = F.when(F.col("_p"), F.col("company"))
    city = F.when(~F.col("_p"), F.col("city"))
    blank_c = F.col("_p") & (F.col("company").isNull() | (F.col("company") == ""))
    blank_t = ~F.col("_p") & (F.col("city").isNull() | (F.col("city") == ""))
    return stacked.agg(
        (F.count_distinct(F.when(~blank_c, F.lower(comp)))
         + F.coalesce(F.max(F.when(blank_c, 1)), F.lit(0))).cast("bigint").alias("total_companies"),
        (F.count_distinct(F.when(~blank_t, F.lower(city)))
         + F.coalesce(F.max(F.when(blank_t, 1)), F.lit(0))).cast("bigint").alias("total_cities"))


def _slice_rows(salaries: DataFrame) -> DataFrame:
    """Each row once under 'ALL' and once under its upper-cased level (if any)."""
    return (salaries.select("work_year", "salary_in_usd",
                            F.explode(F.filter(F.array(F.lit("ALL"), F.upper("experience_level")),
                                               lambda x: x.isNotNull())).alias("slice")))


def _slice_year(salaries: DataFrame) -> DataFrame:
    return (_slice_rows(salaries).groupBy("slice", "work_year")
            .agg(F.count("*").alias("n"), F.avg("salary_in_usd").alias("mean")))


def _yoy_frame(salaries: DataFrame) -> DataFrame:
    """Per slice: its latest year, that year's figures, and the prior year for the
    whole table and for the slice. Salaries are read once; the windows run over one
    row per slice and year."""
    year, prior = F.col("work_year"), (-1, -1)
    own = Window.partitionBy("slice").orderBy("work_year").rangeBetween(*prior)
    whole = Window.orderBy("work_year").rangeBetween(*prior)
    in_all = F.col("slice") == "ALL"
    latest = F.row_number().over(Window.partitionBy("slice").orderBy(F.desc_nulls_last("work_year")))
    return (_slice_year(salaries).where(year.isNotNull())
            .select("slice", year.alias("selected_year"), "n", "mean", latest.alias("_latest"),
                    F.max("n").over(own).alias("prior_n"), F.max("mean").over(own).alias("prior_mean"),
                    F.max(F.when(in_all, F.col("n"))).over(whole).alias("prior_all_n"),
                    F.max(F.when(in_all, F.col("mean"))).over(whole).alias("prior_all_mean"))
            .where(F.col("_latest") == 1))


def yoy_posting_growth(salaries: DataFrame) -> DataFrame:
    """Rows in each slice's latest year against the year before, for the whole table
    (as the dashboard's ALL filter does) and for the same slice."""
    f = _yoy_frame(salaries)
    return f.select("slice", F.col("selected_year").cast("int").alias("selected_year"),
                    F.col("n").alias("postings_selected_year"),
                    F.col("prior_all_n").alias("prior_all"),
                    growth(F.col("n"), F.col("prior_all_n")).alias("growth_all"),
                    F.col("prior_n").alias("prior_filtered"),
                    growth(F.col("n"), F.col("prior_n")).alias("growth_filtered"))


def yoy_salary_growth(salaries: DataFrame) -> DataFrame:
    """Mean salary of each slice's latest year against the year before, whole table and slice."""
    f = _yoy_frame(salaries)
    return f.select("slice", F.col("selected_year").cast("int").alias("selected_year"),
                    F.col("mean").alias("avg_selected_year"),
                    F.col("prior_all_mean").alias("prior_avg_all"),
                    growth(F.col("mean"), F.col("prior_all_mean")).alias("growth_all"),
                    F.col("prior_mean").alias("prior_avg_filtered"),
                    growth(F.col("mean"), F.col("prior_mean")).alias("growth_filtered"))


def avg_salary_by_experience(salaries: DataFrame) -> DataFrame:
    """Plain mean of the per-level mean salaries (levels upper-cased, NULL a level)."""
    means = (salaries.groupBy(F.upper("experience_level").alias("level"))
             .agg(F.avg("salary_in_usd").alias("mean")).where(F.col("mean").isNotNull()))
    return means.agg(F.avg("mean").alias("avg_salary_by_experience"), F.count("*").alias("levels"))


def mart_measures(views: dict[str, DataFrame]) -> DataFrame:
    """Dashboard totals over the published view results, in one row."""
    parts = [
        views["salary_by_skill"].select(F.col("job_count").alias("skill_n"),
                                        F.col("avg_salary_k").alias("skill_avg")),
        views["skill_cooccurrence"].select(F.col("co_occurrences").alias("pair_n")),
        views["city_job_counts"].select(F.col("job_count").alias("city_n")),
        views["salary_by_location"].select(F.col("avg_salary").alias("loc_avg")),
        views["top_analyst_companies"].select(F.col("analyst_job_count").alias("analyst_n")),
        views["salary_by_company_size"].select(F.col("avg_salary").alias("size_avg")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    zero = F.lit(0).cast("bigint")
    return stacked.agg(
        F.coalesce(F.sum("skill_n"), zero).cast("bigint").alias("skill_mentions"),
        F.avg("skill_avg").alias("avg_salary_by_skill"),
        F.max("pair_n").cast("bigint").alias("top_pair_count"),
        F.coalesce(F.sum("city_n"), zero).cast("bigint").alias("jobs_in_city"),
        F.avg("loc_avg").alias("avg_salary_by_location"),
        F.coalesce(F.sum("analyst_n"), zero).cast("bigint").alias("analyst_jobs_by_company"),
        F.avg("size_avg").alias("avg_salary_by_company_size"))


def ai_impact_measures(ai_market: DataFrame, ai_impact: DataFrame) -> DataFrame:
    """Per industry and for 'ALL': rows, high-risk jobs and remote-friendly share,
    with the overall mean AI workload ratio (that table has no industry)."""
    (ratio,) = scalars(ai_impact, F.avg("ai_workload_ratio"))
    per = (ai_market.rollup("industry")
           .agg(F.grouping("industry").alias("_g"), F.count("*").alias("rows"),
                F.count_if(F.lower("automation_risk") == "high").alias("high_automation_risk_jobs"),
                F.count_if(F.lower("remote_friendly") == "yes").alias("_yes")))
    return per.select(F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col("industry")).alias("industry"),
                      "rows", "high_automation_risk_jobs",
                      F.try_divide(F.col("_yes").cast("double"), F.col("rows").cast("double"))
                      .alias("remote_friendly_share"),
                      F.lit(ratio).cast("double").alias("avg_ai_workload_ratio"))


PAGES = ("executive", "salary", "ai", "forecast")


def kpi_cards(salaries: DataFrame, postings: DataFrame, ai_market: DataFrame,
              ai_impact: DataFrame, accuracy: int | None = None, page: str | None = None,
              filters: Mapping[str, Column] | None = None, keep_filters: bool = False) -> DataFrame:
    """Headline numbers of the executive, salary, AI and forecast pages, or of one ``page``.

    ``filters`` maps the names of the first four arguments to conditions, as slicers do;
    each reaches its own table alone. Growth compares the chosen salaries of their
    latest year with all salaries of the year before, or with ``keep_filters`` with the
    chosen ones.

    Each table that a page needs is aggregated once; the one-row results are unpivoted to
    (page, measure, value) rows and stacked. Salary percentiles are exact unless
    ``accuracy`` asks for the approximate sketch (see ``sliced_salary_measures``).
    """
    filters, tables = filters or {}, {"salaries": salaries, "postings": postings, "ai_market": ai_market,
                                      "ai_impact": ai_impact}
    if page not in (None, *PAGES) or filters.keys() - tables.keys():
        raise ValueError(f"pages are {PAGES}, filters are for {tuple(tables)}")
    chosen = {name: df.where(filters[name]) if name in filters else df for name, df in tables.items()}
    usd, g, parts = F.col("salary_in_usd"), F.col, []

    def shown(*pages: str) -> bool:
        return page is None or page in pages

    def add(df: DataFrame, *items: tuple[str, str, Column]) -> None:
        parts.append(df.select(F.inline(F.array(*[
            F.struct(F.lit(p).alias("page"), F.lit(m).alias("measure"), v.cast("double").alias("value"))
            for p, m, v in items if shown(p)]))))

    if shown("executive", "salary"):
        add(chosen["salaries"].agg(F.count("*").alias("n"), F.avg(usd).alias("mean")),
            ("executive", "total_postings", g("n")), ("executive", "avg_salary", g("mean")),
            ("salary", "avg_salary", g("mean")))
    if shown("forecast"):
        (latest,) = scalars(chosen["salaries"], F.max("work_year"))
        this, prior = F.lit(latest), F.lit(None if latest is None else latest - 1)
        counted = [F.count(F.lit(1)).alias("n"), F.avg(usd).alias("mean")]
        now = chosen["salaries"].where(g("work_year") == this).agg(*counted)
        then = (chosen["salaries"] if keep_filters else salaries).where(g("work_year") == prior).agg(*counted)
        both = (now.select(F.struct("*").alias("now")).unionByName(then.select(F.struct("*").alias("then")), True)
                .agg(F.max("now").alias("now"), F.max("then").alias("then")))
        add(both, ("forecast", "yoy_posting_growth", growth(g("now.n"), g("then.n"))),
            ("forecast", "yoy_salary_growth", growth(g("now.mean"), g("then.mean"))))
    if shown("salary"):
        if accuracy:
            sketch = F.percentile_approx(usd, list(QUARTILES), accuracy).cast("array<double>")
            quartiles = chosen["salaries"].agg(sketch.alias("q"))
        else:
            counts = (chosen["salaries"].groupBy(usd.alias("v")).agg(F.count(F.lit(1)).alias("c"))
                      .withColumn("g", F.lit(0)))
            quartiles = percentiles(counts, "g", QUARTILES).agg(F.first("q").alias("q"))  # one row, also of no salaries
        add(quartiles, *[("salary", m, g("q")[i]) for i, m in enumerate(("median_salary", "salary_p25", "salary_p75"))])
    if shown("executive"):
        c = F.col("company")
        blank = c.isNull() | (c == "")
        add(chosen["postings"].agg((F.count_distinct(F.when(~blank, F.lower(c)))
                                    + F.coalesce(F.max(F.when(blank, 1)), F.lit(0))).alias("n")),
            ("executive", "total_companies", g("n")))
    if shown("executive", "ai"):
        share = F.try_divide(F.count_if(F.lower("remote_friendly") == "yes").cast("double"), F.count("*").cast("double"))
        add(chosen["ai_market"].agg(F.count_if(F.lower("automation_risk") == "high").alias("high"), share.alias("share")),
            ("executive", "remote_friendly_share", g("share")), ("ai", "high_automation_risk_jobs", g("high")),
            ("ai", "remote_friendly_share", g("share")))
    if shown("ai"):
        add(chosen["ai_impact"].agg(F.avg("ai_workload_ratio").alias("mean")), ("ai", "avg_ai_workload_ratio", g("mean")))
    return reduce(DataFrame.unionByName, parts)
