"""The analytical views behind the dashboard: growth, rankings, shares and salary
statistics.

Every view aggregates first and ranks afterwards. Ranking windows without a
partition run in one task, so they are only ever applied to the aggregated rows
(titles, cities, skills...), never to fact rows. Aggregations use map-side
partial aggregation, so a key that holds a large share of the rows (a hot job
title or skill) is reduced in every map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborlens.functions.columns import LEVEL_LABELS, SIZE_LABELS, pct, relabel, skill_items
from laborlens.functions.plan import broadcast_bounded, rank_desc, scalars



def role_growth(salaries: DataFrame, min_total: int = 10) -> DataFrame:
    """Rank job titles by the change in rows between the table's first and last year.

    First and last year are the whole table's. A title needs ``min_total`` rows
    over all years; the percent change is NULL when the first year has none.
    """
    lo, hi = scalars(salaries, F.min("work_year"), F.max("work_year"))
    per_title = (salaries.where(F.col("job_title").isNotNull())
                 .groupBy("job_title")
                 .agg(F.count_if(F.col("work_year") == F.lit(lo)).alias("first_year_postings"),
                      F.count_if(F.col("work_year") == F.lit(hi)).alias("last_year_postings"),
                      F.count("*").alias("total"))
                 .where(F.col("total") >= min_total))
    first, last = F.col("first_year_postings"), F.col("last_year_postings")
    growth = (per_title
              .withColumn("net_growth", last - first)
              .withColumn("pct_growth_first_to_last_year",
                          F.round((F.try_divide(last.cast("double"), first.cast("double")) - 1.0) * 100.0, 1)))
    return (rank_desc(growth, "net_growth", "growth_rank")
            .select("job_title", "first_year_postings", "last_year_postings", "net_growth",
                    "pct_growth_first_to_last_year", "growth_rank"))


def role_year_panel(salaries: DataFrame) -> DataFrame:
    """Every title for every year from the table's first to last, gaps filled with 0.

    Yearly counts and means are aggregated per (title, year), then folded into
    one map per title; the year spine is generated from that map, so there is
    no join against a spine table.
    """
    lo, hi = scalars(salaries, F.min("work_year"), F.max("work_year"))
    yearly = (salaries.where(F.col("job_title").isNotNull())
              .groupBy("job_title", "work_year")
              .agg(F.count("*").alias("n"), F.avg("salary_in_usd").alias("mean")))
    per_title = (yearly.groupBy("job_title")
                 .agg(F.map_from_entries(F.collect_list(
                     F.struct("work_year", F.struct("n", "mean")))).alias("by_year")))
    if lo is None:
        spine = F.array().cast("array<int>")
    else:
        spine = F.sequence(F.lit(lo), F.lit(hi))

    def cell(y):
        return F.element_at(F.col("by_year"), y)

    def n_at(y):
        return F.coalesce(cell(y).getField("n"), F.lit(0).cast("bigint"))

    year = F.col("work_year")
    return (per_title.select("job_title", "by_year", F.explode(spine).alias("work_year"))
            .select("job_title", year.cast("int").alias("work_year"),
                    n_at(year).alias("postings"),
                    cell(year).getField("mean").alias("avg_salary"),
                    F.when(year > F.lit(lo), n_at(year - 1)).alias("prev_postings"),
                    n_at(F.lit(lo)).alias("first_year_postings"),
                    n_at(F.lit(hi)).alias("last_year_postings")))


def city_job_counts(listings: DataFrame) -> DataFrame:
    """Pareto table of listings per (city, state): count, rank, running total, share.

    The running total follows (count desc, city, state nulls last). It is taken
    without one global window over every group: a group's running total is the
    listings of all groups with a larger count plus its own count times its
    position among the groups sharing that count. The first part and the rank
    come from the small table of distinct counts; the position from a window
    partitioned by the count.
    """
    groups = (listings.where(F.col("city").isNotNull() & (F.col("city") != ""))
              .groupBy("city", "state").agg(F.count("*").alias("job_count")))
    hist = groups.groupBy("job_count").agg(F.count(F.lit(1)).alias("_k"))
    by_count = Window.orderBy(F.desc("job_count"))
    above = by_count.rowsBetween(Window.unboundedPreceding, -1)
    listed = F.col("job_count") * F.col("_k")
    ranks = hist.select(
        "job_count",
        (F.coalesce(F.sum("_k").over(above), F.lit(0)) + F.lit(1)).cast("int").alias("city_rank"),
        F.coalesce(F.sum(listed).over(above), F.lit(0)).alias("_before"),
        F.sum(listed).over(Window.partitionBy()).alias("_total"))
    position = F.row_number().over(Window.partitionBy("job_count").orderBy(F.asc("city"), F.asc_nulls_last("state")))
    running = (F.col("_before") + F.col("job_count") * F.col("_pos")).cast("bigint")
    return (groups.withColumn("_pos", position)
            .join(ranks, "job_count")
            .withColumn("running_total", running)
            .select("city", "state", "job_count", "city_rank", "running_total",
                    F.round(pct(F.col("running_total"), F.col("_total")), 1).alias("cumulative_pct")))


def top_analyst_companies(postings: DataFrame, pattern: str = "Analyst") -> DataFrame:
    """Companies ranked (dense) by postings whose category contains ``pattern``, any case."""
    counted = (postings
               .where(F.lower(F.col("title_category")).contains(pattern.lower())
                      & F.col("company").isNotNull() & (F.col("company") != "Unknown"))
               .groupBy(F.col("company").alias("company_clean"))
               .agg(F.count("*").alias("analyst_job_count")))
    return rank_desc(counted, "analyst_job_count", "company_rank", dense=True)


def work_mode_split(listings: DataFrame) -> DataFrame:
    """Count and share of listings per stored work mode (NULL dropped, spellings kept)."""
    modes = (listings.where(F.col("remote").isNotNull())
             .groupBy(F.col("remote").alias("work_mode")).agg(F.count("*").alias("job_count")))
    return (modes
            .withColumn("pct_of_total",
                        F.round(pct(F.col("job_count"), F.sum("job_count").over(Window.partitionBy())), 1))
            .withColumn("mode_rank", F.rank().over(Window.orderBy(F.desc("job_count")))))


def experience_distribution(salaries: DataFrame) -> DataFrame:
    """Rows, rounded mean salary and share per raw level code, with readable names."""
    levels = (salaries.groupBy("experience_level")
              .agg(F.count("*").alias("job_count"),
                   F.round(F.avg("salary_in_usd"), 0).alias("avg_salary")))
    return (levels
            .withColumn("pct_of_total",
                        F.round(pct(F.col("job_count"), F.sum("job_count").over(Window.partitionBy())), 1))
            .withColumn("rank_by_volume", F.rank().over(Window.orderBy(F.desc("job_count"))))
            .select(relabel("experience_level", LEVEL_LABELS).alias("experience_level"),
                    "job_count", "avg_salary", "pct_of_total", "rank_by_volume"))


def salary_by_skill(postings: DataFrame, min_count: int = 10) -> DataFrame:
    """Salary statistics (thousands of USD) per listed tool skill with enough items."""
    items = postings.select(F.explode(skill_items("extracted_skills")).alias("skill"), "avg_salary_k")
    stats = (items.groupBy("skill")
             .agg(F.count("*").alias("job_count"),
                  F.round(F.avg("avg_salary_k"), 1).alias("avg_salary_k"),
                  F.round(F.min("avg_salary_k"), 1).alias("min_salary_k"),
                  F.round(F.max("avg_salary_k"), 1).alias("max_salary_k"))
             .where(F.col("job_count") >= min_count))
    return stats.withColumn("salary_rank", F.rank().over(Window.orderBy(F.desc_nulls_last("avg_salary_k"))))


def salary_by_location(salaries: DataFrame, min_count: int = 5, tiles: int = 4) -> DataFrame:
    """Salary statistics per company location with a rank and pay tile (tile 1 pays most)."""
    usd = F.col("salary_in_usd").cast("double")
    stats = (salaries.groupBy("company_location")
             .agg(F.count("*").alias("job_count"),
                  F.round(F.avg(usd), 0).alias("avg_salary"),
                  F.round(F.min(usd), 0).alias("min_salary"),
                  F.round(F.max(usd), 0).alias("max_salary"))
             .where(F.col("job_count") >= min_count))
    return (stats
            .withColumn("salary_rank", F.rank().over(Window.orderBy(F.desc_nulls_last("avg_salary"))))
            .withColumn("salary_quartile",
                        F.ntile(tiles).over(Window.orderBy(F.desc_nulls_last("avg_salary"),
                                                           F.asc("company_location")))))


def salary_by_company_size(salaries: DataFrame) -> DataFrame:
    """Rows and rounded mean salary per raw company-size code, ranked by the mean."""
    sizes = (salaries.groupBy("company_size")
             .agg(F.count("*").alias("job_count"), F.round(F.avg("salary_in_usd"), 0).alias("avg_salary")))
    return (sizes.withColumn("salary_rank", F.rank().over(Window.orderBy(F.desc_nulls_last("avg_salary"))))
            .select(relabel("company_size", SIZE_LABELS).alias("company_size"),
                    "job_count", "avg_salary", "salary_rank"))


def skill_cooccurrence(links: DataFrame, codes: DataFrame) -> DataFrame:
    """How often two job functions are attached to the same listing, ranked.

    Link rows are first counted per (job, code), so a pair's count is the sum of
    the products of the two counts: repeated links still multiply, but each job
    contributes at most (distinct codes)^2 / 2 pairs however many link rows it
    has. Codes missing from the lookup are dropped before pairing.
    """
    lookup = broadcast_bounded(codes.select("skill_abr", "skill_name"))
    counted = (links.join(lookup.select("skill_abr"), "skill_abr", "left_semi")
               .groupBy("job_id", "skill_abr").agg(F.count("*").alias("n")))
    a, b = counted.alias("a"), counted.alias("b")
    pairs = (a.join(b, (F.col("a.job_id") == F.col("b.job_id")) & (F.col("a.skill_abr") < F.col("b.skill_abr")))
             .groupBy(F.col("a.skill_abr").alias("code_1"), F.col("b.skill_abr").alias("code_2"))
             .agg(F.sum(F.col("a.n") * F.col("b.n")).alias("co_occurrences")))
    l1 = lookup.select(F.col("skill_abr").alias("code_1"), F.col("skill_name").alias("skill_1"))
    l2 = lookup.select(F.col("skill_abr").alias("code_2"), F.col("skill_name").alias("skill_2"))
    named = pairs.join(l1, "code_1").join(l2, "code_2")
    return (named.withColumn("pair_rank", F.rank().over(Window.orderBy(F.desc("co_occurrences"))))
            .select("skill_1", "skill_2", "co_occurrences", "pair_rank"))


def top_skill_per_role(postings: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` most listed tool skills of each category (ties by skill) with mean salary."""
    items = postings.select("title_category", F.explode(skill_items("extracted_skills")).alias("skill"),
                            "avg_salary_k")
    per_skill = (items.groupBy("title_category", "skill")
                 .agg(F.count("*").alias("job_count"), F.round(F.avg("avg_salary_k"), 1).alias("avg_salary_k")))
    w = Window.partitionBy("title_category").orderBy(F.desc("job_count"), F.asc("skill"))
    return (per_skill.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
            .select("title_category", "skill", "job_count", "avg_salary_k"))


VIEWS = ("role_growth", "city_job_counts", "top_analyst_companies", "work_mode_split",
         "experience_distribution", "salary_by_skill", "salary_by_location",
         "salary_by_company_size", "skill_cooccurrence", "top_skill_per_role")


def build_views(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The ten analytical views with default parameters, from the named input tables."""
    s, p, c = tables["salary_records"], tables["job_postings"], tables["city_listings"]
    return {
        "role_growth": role_growth(s),
        "city_job_counts": city_job_counts(c),
        "top_analyst_companies": top_analyst_companies(p),
        "work_mode_split": work_mode_split(c),
        "experience_distribution": experience_distribution(s),
        "salary_by_skill": salary_by_skill(p),
        "salary_by_location": salary_by_location(s),
        "salary_by_company_size": salary_by_company_size(s),
        "skill_cooccurrence": skill_cooccurrence(tables["job_skill_links"], tables["skill_codes"]),
        "top_skill_per_role": top_skill_per_role(p),
    }
