"""Datasets behind the dashboard visuals: trends, cross-checks, scorecards and the
AI-impact pages. Plain grouped aggregates with map-side partial aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlens.functions.plan import numbered_top

from laborlens.operators.views import salary_by_skill


def experience_counts_by_year(salaries: DataFrame) -> DataFrame:
    """Rows per year and raw experience level (NULL a level of its own)."""
    return salaries.groupBy("work_year", "experience_level").agg(F.count("*").alias("job_count"))


def remote_trends(salaries: DataFrame) -> DataFrame:
    """Mean remote ratio (0-100) and rows per year and role family."""
    return (salaries.groupBy("work_year", "role")
            .agg(F.avg("remote_ratio").alias("avg_remote_ratio"), F.count("*").alias("job_count")))


def salary_trends(salaries: DataFrame) -> DataFrame:
    """Mean salary in dollars and rows per year and role family."""
    return (salaries.groupBy("work_year", "role")
            .agg(F.avg("salary_in_usd").alias("avg_salary_usd"), F.count("*").alias("job_count")))


def country_salary(salaries: DataFrame) -> DataFrame:
    """Unrounded mean salary and rows per company location, without a support threshold."""
    return (salaries.groupBy("company_location")
            .agg(F.avg("salary_in_usd").alias("avg_salary_usd"), F.count("*").alias("job_count")))


def experience_salary(salaries: DataFrame) -> DataFrame:
    """Unrounded mean salary and rows per raw, non-NULL experience-level code."""
    return (salaries.where(F.col("experience_level").isNotNull()).groupBy("experience_level")
            .agg(F.avg("salary_in_usd").alias("avg_salary_usd"), F.count("*").alias("job_count")))


def skill_demand_by_category(postings: DataFrame,
                             categories: Sequence[str] = ("Data Analyst", "Data Scientist"),
                             min_count: int = 10) -> DataFrame:
    """Salary-by-skill statistics for postings of the chosen categories (exact match).

    The filter is applied before the skill lists are exploded, so it is pushed
    into the scan and only the chosen postings are aggregated.
    """
    return salary_by_skill(postings.where(F.col("title_category").isin(list(categories))), min_count)


def locations_in_quartile(by_location: DataFrame, quartiles: Sequence[int] = (1,)) -> DataFrame:
    """Rows of the location ranking in the chosen pay quartiles, ranks unchanged."""
    return by_location.where(F.col("salary_quartile").isin(list(quartiles)))


def top_hiring_companies(analyst_companies: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` companies by analyst postings, ties by name, numbered 1..n."""
    top = numbered_top(analyst_companies, [F.desc("analyst_job_count"), F.asc("company_clean")], n)
    return top.select("position", "company_clean", "analyst_job_count", "company_rank")


def company_scorecard(postings: DataFrame) -> DataFrame:
    """Postings, mean rating and mean salary (thousands) per non-NULL company."""
    return (postings.where(F.col("company").isNotNull()).groupBy("company")
            .agg(F.count("*").alias("postings"), F.avg("rating").alias("avg_rating"),
                 F.avg("avg_salary_k").alias("avg_salary_k")))


def ai_skill_demand(ai_market: DataFrame) -> DataFrame:
    """Jobs per required skill and AI adoption level."""
    return (ai_market.groupBy("required_skills", "ai_adoption_level")
            .agg(F.count("*").alias("job_count")))


def ai_workload_by_domain(ai_impact: DataFrame) -> DataFrame:
    """Rows and mean AI workload ratio per (domain, task count)."""
    return (ai_impact.groupBy("domain", "tasks")
            .agg(F.count("*").alias("rows"), F.avg("ai_workload_ratio").alias("avg_ai_workload_ratio")))


def growth_projection_by_industry(ai_market: DataFrame) -> DataFrame:
    """Growth, Stable and Decline job counts per industry (0 when none)."""
    p = F.col("job_growth_projection")
    return (ai_market.groupBy("industry")
            .agg(F.count_if(p == "Growth").alias("growth"), F.count_if(p == "Stable").alias("stable"),
                 F.count_if(p == "Decline").alias("decline")))
