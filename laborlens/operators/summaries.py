"""Narrative summaries: headline statistics plus one generated English sentence.

Each summary is a handful of aggregates over a fact table, reduced map-side and
combined by a last aggregate over their few rows; the sentence is assembled with
``format_number`` / ``concat`` on the JVM, so no row reaches Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlens.functions.columns import LEVEL_LABELS, relabel, skill_items
from laborlens.operators.skills import skilled_postings


def _num(c: Column, digits: int) -> Column:
    """Number text with thousands separators, rounded half to even first."""
    return F.format_number(F.bround(c, digits), digits)


def executive_summary(salaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Row count, mean salary, most common level and its share, share of fully
    remote rows, latest year and the change in mean between the last two years
    present, with a one-sentence market summary.

    One row for the whole table, or one per combination of the columns ``by`` (NULL a
    value of its own). Salaries are read once: totals, levels and years are grouping
    sets of one aggregate, and what follows sees one row per level and year.
    """
    n, usd = F.count(F.lit(1)), F.avg("salary_in_usd")
    sets = [[*by], [*by, "_level"], [*by, "_year"]]
    stats = (salaries.select(*by, "salary_in_usd", "remote_ratio", F.col("experience_level").alias("_level"),
                             F.col("work_year").alias("_year"))
             .groupingSets(sets, *by, "_level", "_year")
             .agg(n.alias("n"), usd.alias("mean"), F.count_if(F.col("remote_ratio") == 100).alias("remote"),
                  (F.grouping("_level") == 0).alias("_by_level"), (F.grouping("_year") == 0).alias("_by_year")))
    whole = ~F.col("_by_level") & ~F.col("_by_year")
    level, year = F.col("_level").isNotNull(), F.col("_year").isNotNull()
    years = F.sort_array(F.collect_list(F.when(year, F.struct("_year", "mean"))), asc=False)
    last, before = F.get("_years", F.lit(0)), F.get("_years", F.lit(1))
    out = (stats.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(whole, F.col("n"))), F.lit(0)).alias("total_rows"),
        F.max(F.when(whole, F.col("mean"))).alias("avg_salary"),
        F.min(F.when(level, F.struct((-F.col("n")).alias("n"), F.col("_level").alias("level")))).alias("_top"),
        F.sum(F.when(level, F.col("n"))).alias("_with_level"),
        F.sum(F.when(whole, F.col("remote"))).alias("_remote"), years.alias("_years"))
        .select(*by, "total_rows", "avg_salary", relabel(F.col("_top.level"), LEVEL_LABELS).alias("top_level"),
                F.try_divide(F.col("_top.n") * -100.0, F.col("_with_level")).alias("top_level_pct"),
                F.try_divide(F.col("_remote") * 100.0, F.col("total_rows")).alias("remote_pct"),
                last["_year"].cast("int").alias("latest_year"),
                ((F.try_divide(last["mean"], before["mean"]) - 1.0) * 100.0).alias("yoy_change_pct")))
    change = F.when(F.col("yoy_change_pct").isNull(), F.lit(""))
    change = change.when(F.col("yoy_change_pct") > 0, F.concat(
        F.lit(", and the mean rose "), _num(F.col("yoy_change_pct"), 1), F.lit("% over the year before")))
    change = change.otherwise(F.concat(
        F.lit(", and the mean fell "), _num(F.abs(F.col("yoy_change_pct")), 1), F.lit("% against the year before")))
    summary = F.concat(
        F.lit("Across "), _num(F.col("total_rows"), 0), F.lit(" salary records the mean salary is $"),
        F.coalesce(_num(F.col("avg_salary"), 0), F.lit("n/a")), F.lit("; "),
        F.coalesce(F.col("top_level"), F.lit("no")), F.lit(" roles are the most common ("),
        F.coalesce(_num(F.col("top_level_pct"), 1), F.lit("0.0")), F.lit("% of records with a level), "),
        F.coalesce(_num(F.col("remote_pct"), 1), F.lit("0.0")), F.lit("% are fully remote, the latest year is "),
        F.coalesce(F.col("latest_year").cast("string"), F.lit("unknown")), change, F.lit("."))
    return out.withColumn("summary", summary)


def skill_demand_summary(postings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Posting count, distinct skills, top skill and its share of postings and
    the five most listed skills of postings with a skill list, plus a sentence.

    One row for all of them, or one per combination of the columns ``by`` (any that
    ``skilled_postings`` returns; NULL a value of its own).

    Items are first counted per (posting, skill), a key with no hot value, so a
    skill listed by most postings is reduced across many tasks before the
    per-skill shuffle. Each task keeps its own first five skills before they are ranked.
    """
    skilled = skilled_postings(postings).select(
        *[F.col(c).alias(f"_{i}") for i, c in enumerate(by)], "job_id", "extracted_skills")
    keys = [f"_{i}" for i in range(len(by))]
    per_pair = (skilled.select(*keys, "job_id", F.explode(skill_items("extracted_skills")).alias("skill"))
                .groupBy(*keys, "job_id", "skill").agg(F.count(F.lit(1)).alias("m")))
    per_skill = (per_pair.groupBy(*keys, "skill")
                 .agg(F.sum("m").alias("items"), F.count(F.lit(1)).alias("listing")))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("items"), F.asc("skill")))
    top5 = per_skill.withColumn("position", place).where("position <= 5")
    stacked = (skilled.groupBy(*keys).agg(F.count(F.lit(1)).alias("postings"))
               .unionByName(per_skill.groupBy(*keys).agg(F.count(F.lit(1)).alias("distinct_skills")),
                            allowMissingColumns=True)
               .unionByName(top5.select(*keys, F.struct("position", "skill", "listing").alias("top")),
                            allowMissingColumns=True))
    first = F.get("top", F.lit(0))
    out = (stacked.groupBy(*keys).agg(F.coalesce(F.sum("postings"), F.lit(0)).alias("postings"),
                                      F.coalesce(F.sum("distinct_skills"), F.lit(0)).alias("distinct_skills"),
                                      F.array_sort(F.collect_list("top")).alias("top"))
           .select(*[F.col(k).alias(c) for k, c in zip(keys, by)], "postings", "distinct_skills",
                   first["skill"].alias("top_skill"),
                   F.try_divide(first["listing"] * 100.0, F.col("postings")).alias("top_skill_share_pct"),
                   F.array_join(F.col("top.skill"), ", ").alias("top_5")))
    share = _num(F.col("top_skill_share_pct"), 1)
    lead = F.when(F.col("top_skill_share_pct") > 50, F.concat(
        F.lit(" is required by a majority of them ("), share, F.lit("%)"))).otherwise(F.concat(
            F.lit(" leads but appears in only "), share, F.lit("% of them")))
    summary = F.when(F.col("top_skill").isNull(), F.concat(
        F.lit("No posting among "), _num(F.col("postings"), 0), F.lit(" lists a skill."))).otherwise(F.concat(
            F.lit("Of "), _num(F.col("postings"), 0), F.lit(" postings listing "),
            _num(F.col("distinct_skills"), 0), F.lit(" distinct skills, "), F.col("top_skill"), lead,
            F.lit("; the five most listed are "), F.col("top_5"), F.lit(".")))
    return out.withColumn("summary", summary)
