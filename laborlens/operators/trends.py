"""Listing trends and approximate dashboard statistics.

Counts are grouped aggregates (map-side partial aggregation, so a hot company
or state is reduced inside every map task). Windows without a partition (month
lag, company rank) only ever run on the aggregated rows. The approximate
statistics use mergeable sketches (quantile summaries, HyperLogLog++), which
combine partial results per task and never hold a group's values in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborlens.functions.columns import growth_pct, pct, skill_items, utc_month
from laborlens.functions.plan import rank_desc, scalars
from laborlens.operators.skills import extract_skills, mentioning

# Canonical tool skills that make a posting an AI posting.
AI_SKILLS = ("Computer Vision", "Deep Learning", "Machine Learning", "Nlp")


def monthly_new_postings(listings: DataFrame, ts: str = "posted_at") -> DataFrame:
    """(month, new_postings, prev_postings, growth_pct) for every calendar month from
    the first to the last, gaps filled with 0."""
    counts = (listings.where(F.col(ts).isNotNull())
              .groupBy(utc_month(ts).alias("month")).agg(F.count(F.lit(1)).alias("n")))
    spine = counts.agg(F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH")))
                       .alias("month"))
    filled = spine.join(counts, "month", "left").select("month", F.coalesce("n", F.lit(0)).alias("new_postings"))
    prev = F.lag("new_postings").over(Window.orderBy("month"))
    return (filled.withColumn("prev_postings", prev)
            .withColumn("growth_pct", F.lit(100.0) * (F.try_divide(F.col("new_postings").cast("double"),
                                                                   F.col("prev_postings").cast("double")) - 1.0))
            .select("month", F.col("new_postings").cast("bigint").alias("new_postings"),
                    F.col("prev_postings").cast("bigint").alias("prev_postings"), "growth_pct"))


def company_hiring_growth(listings: DataFrame, ts: str = "posted_at") -> DataFrame:
    """Listings per company in the table's latest month against the month before,
    ranked by the change (competition rank)."""
    (latest,) = scalars(listings, F.max(utc_month(ts)))
    if latest is None:
        latest_c, prior_c = F.lit(None).cast("date"), F.lit(None).cast("date")
    else:
        latest_c = F.lit(latest)
        prior_c = F.add_months(latest_c, -1)
    month = utc_month(ts)
    # The two-month filter on the raw timestamp reaches the Parquet scan.
    recent = listings.where(F.col("company").isNotNull() & (F.col(ts) >= F.to_timestamp(prior_c)))
    per = (recent.groupBy("company")
           .agg(F.count_if(month == latest_c).alias("current"), F.count_if(month == prior_c).alias("previous"))
           .where((F.col("current") > 0) | (F.col("previous") > 0)))
    changes = per.select("company", "current", "previous", (F.col("current") - F.col("previous")).alias("change"),
                         growth_pct(F.col("current"), F.col("previous")).alias("growth_pct"))
    return rank_desc(changes, "change", "growth_rank")


def jobs_by_state(listings: DataFrame) -> DataFrame:
    """(state, remote, job_count, state_share): counts per state and work mode as
    stored, with each pair's share of its state's listings."""
    counts = listings.groupBy("state", "remote").agg(F.count(F.lit(1)).alias("job_count"))
    total = F.sum("job_count").over(Window.partitionBy("state"))
    return counts.withColumn("state_share", F.col("job_count") / total)


def ai_job_share(postings: DataFrame, dictionary: DataFrame, ai_skills: tuple[str, ...] = AI_SKILLS) -> DataFrame:
    """(month, state, postings, ai_postings, ai_share_pct) per UTC calendar month of
    ``posted_at`` and trimmed state (NULL state kept as its own group).

    A posting is an AI posting when its skill list names one of ``ai_skills`` or
    its description contains a dictionary term of one of them. The description
    check is a join against the AI part of the dictionary that only yields the
    postings that match; the flag is then a left join on the unique job id, and
    the counts combine partially in every map task, so a state holding most
    postings is reduced before its shuffle.
    """
    ai = list(ai_skills)
    in_text = mentioning(postings, dictionary.where(F.col("skill").isin(ai))).select(
        "job_id", F.lit(True).alias("_in_text"))
    listed = F.coalesce(F.exists(skill_items("extracted_skills"), lambda x: x.isin(ai)), F.lit(False))
    rows = (postings.where(F.col("posted_at").isNotNull())
            .select("job_id", utc_month("posted_at").alias("month"), F.trim("state").alias("state"),
                    listed.alias("_listed"))
            .join(in_text, "job_id", "left"))
    is_ai = F.col("_listed") | F.coalesce(F.col("_in_text"), F.lit(False))
    counts = (rows.groupBy("month", "state")
              .agg(F.count(F.lit(1)).alias("postings"), F.count_if(is_ai).alias("ai_postings")))
    return counts.select("month", "state", "postings", "ai_postings",
                         (F.lit(100.0) * F.col("ai_postings") / F.col("postings")).alias("ai_share_pct"))


def regional_hiring_index(listings: DataFrame, ts: str = "posted_at") -> DataFrame:
    """(state, month, listings, base_listings, hiring_index) for every calendar month
    from the state's first month with a listing to the table's last month.

    ``hiring_index`` is 100 times the month's listings over the listings of the
    state's first month (the base), so every state starts at 100 and months
    without listings read 0. Listings without a state or a posting time are left
    out. Counts are grouped per (state, month) with map-side partial
    aggregation; the month spine and the per-state base are built from those
    aggregated rows only.
    """
    state = F.trim("state")
    counts = (listings.where(F.col(ts).isNotNull() & F.col("state").isNotNull())
              .groupBy(state.alias("state"), utc_month(ts).alias("month"))
              .agg(F.count(F.lit(1)).alias("n")))
    # The table's last month is the latest of the states' last months: a window
    # over one row per state, inside the plan.
    bases = (counts.groupBy("state")
             .agg(F.min("month").alias("_first"), F.max("month").alias("_last_here"),
                  F.min_by("n", "month").alias("base_listings"))
             .withColumn("_last", F.max("_last_here").over(Window.partitionBy())))
    spine = bases.select("state", "base_listings",
                         F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = spine.join(counts, ["state", "month"], "left")
    listings_c = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return filled.select("state", "month", listings_c.alias("listings"),
                         F.col("base_listings").cast("bigint").alias("base_listings"),
                         (F.lit(100.0) * listings_c / F.col("base_listings")).alias("hiring_index"))


def approx_salary_quantiles(salaries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """(company_location, n, p25, p50, p75): exact count and approximate quartiles
    of non-NULL salaries per location (rank error at most n / accuracy)."""
    q = F.percentile_approx("salary_in_usd", [0.25, 0.5, 0.75], accuracy)
    return (salaries.where(F.col("salary_in_usd").isNotNull())
            .groupBy("company_location")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("company_location", "n", *[F.col("_q")[i].cast("double").alias(c)
                                               for i, c in enumerate(("p25", "p50", "p75"))]))


def approx_distinct_companies(listings: DataFrame, rsd: float = 0.02) -> DataFrame:
    """(state, listings, companies): exact listings and approximate distinct
    companies per state (HyperLogLog++), never above the non-NULL company count."""
    return (listings.groupBy("state")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.least(F.approx_count_distinct("company", rsd), F.count("company")).alias("companies")))


def certification_trends(postings: DataFrame, requirements: DataFrame, terms: DataFrame) -> DataFrame:
    """(certification, year, mentions, share_pct, change): how many postings of each UTC
    year name a certification in their description or requirements.

    Terms are found as in ``extract_skills``, blank ones never. Every certification has a
    row for each year from the first to the last of the postings.
    """
    usable = terms.where(F.trim("term") != "").select("term", F.col("certification").alias("skill"))
    texts = postings.select("job_id", F.col("description").alias("text")).unionByName(
        requirements.select("job_id", F.col("requirements").alias("text")))
    found = extract_skills(texts, usable, text="text").where(F.size("skills") > 0)
    dated = postings.select("job_id", F.year("posted_at").alias("year")).where("year IS NOT NULL")
    mentions = (dated.join(found, "job_id").select("year", F.explode("skills").alias("certification"))
                .groupBy("certification", "year").agg(F.count(F.lit(1)).alias("mentions")))
    totals = dated.groupBy("year").agg(F.count(F.lit(1)).alias("_all"))
    years = totals.agg(F.explode(F.sequence(F.min("year"), F.max("year"))).alias("year"))
    grid = terms.select("certification").where("certification IS NOT NULL").distinct().crossJoin(F.broadcast(years))
    counted = (grid.join(mentions, ["certification", "year"], "left").join(totals, "year", "left")
               .withColumn("mentions", F.coalesce("mentions", F.lit(0))))
    before = F.lag("mentions").over(Window.partitionBy("certification").orderBy("year"))
    return counted.select("certification", "year", "mentions", pct(F.col("mentions"), F.col("_all")).alias("share_pct"),
                          (F.col("mentions") - before).alias("change"))
