"""Tool skills: the search-term dictionary, skill extraction from free text, and
the skill lists attached to postings.

Skill extraction is a join, not a loop over terms. Every dictionary term is
keyed by its first run of ``[a-z0-9]`` characters; a term can only occur in a
text where that run occurs as a whole run of the text, so each text is exploded
into those of its runs that begin a term and equi-joined to the (broadcast) dictionary. Only the
few candidate (text, term) pairs that survive are confirmed with the exact
boundary regex, and the text is dropped before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborlens.functions.columns import skill_items
from laborlens.functions.plan import broadcast_bounded, numbered_top, rank_desc, scalars

_RUN = "[a-z0-9]+"


def skill_dictionary(*vocabs: DataFrame) -> DataFrame:
    """Clean (term, skill, ord) dictionary from one or more term tables.

    Rows with a NULL term or skill are dropped; terms are stripped of spaces,
    commas and dots at both ends and dropped when empty. For a term occurring
    more than once (compared exactly) the row with the largest ``ord`` wins.
    """
    terms = vocabs[0]
    for v in vocabs[1:]:
        terms = terms.unionByName(v)
    cleaned = (terms.where(F.col("term").isNotNull() & F.col("skill").isNotNull())
               .select(F.btrim(F.col("term"), F.lit(" ,.")).alias("term"), "skill", "ord")
               .where(F.col("term") != ""))
    return (cleaned.groupBy("term")
            .agg(F.max_by(F.struct("skill", "ord"), F.col("ord")).alias("w"))
            .select("term", F.col("w.skill").alias("skill"), F.col("w.ord").alias("ord")))


def _quoted(c):
    """Regex that matches the text of ``c`` literally."""
    return F.concat(F.lit(r"\Q"), F.replace(c, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


def _term_keys(dictionary: DataFrame) -> DataFrame:
    t = F.lower(F.col("term"))
    return (dictionary.select(t.alias("t"), "skill")
            .where(F.col("t") != "")
            .select("t", "skill",
                    F.regexp_extract("t", _RUN, 0).alias("first_run"),
                    F.concat(F.lit("(^|[^a-z0-9])"), _quoted(F.col("t")), F.lit("($|[^a-z0-9])")).alias("pattern"))
            .withColumn("single", F.col("t") == F.col("first_run")))


def _term_runs(docs: DataFrame, keyed: DataFrame, key: str, text: str, explode=F.explode) -> DataFrame:
    """(key, _low, run): each lower-cased text beside those of its distinct runs that begin a term.

    Other runs are dropped before the explode, which copies the text once per run.
    """
    low = F.lower(F.coalesce(F.col(text), F.lit("")))
    first = F.broadcast(keyed.agg(F.collect_set("first_run").alias("_first")))
    runs = F.array_intersect(F.regexp_extract_all(low, F.lit(_RUN), 0), F.col("_first"))
    return docs.crossJoin(first).select(F.col(key), low.alias("_low"), explode(runs).alias("run"))


def extract_skills(docs: DataFrame, dictionary: DataFrame, key: str = "job_id",
                   text: str = "description") -> DataFrame:
    """(key, skills): sorted distinct canonical skills whose terms occur in the text.

    A term occurs when its lower-cased form appears in the lower-cased text with
    no ``[a-z0-9]`` character just before or after it. NULL or blank text gives [].
    """
    terms = _term_keys(dictionary)
    keyed = broadcast_bounded(terms.where(F.col("first_run") != ""))
    low = F.lower(F.coalesce(F.col(text), F.lit("")))
    runs = _term_runs(docs, keyed, key, text, F.explode_outer)
    hits = runs.join(keyed, runs["run"] == keyed["first_run"], "left")
    confirmed = F.when(F.col("single") | F.regexp_like(F.col("_low"), F.col("pattern")), F.col("skill"))
    found = hits.select(key, confirmed.alias("skill"))
    unkeyed = terms.where(F.col("first_run") == "")
    if unkeyed.limit(1).count() > 0:
        # Terms without any [a-z0-9] character cannot be keyed by a run; they are
        # few by construction and checked against every text.
        extra = (docs.select(F.col(key), low.alias("_low"))
                 .join(broadcast_bounded(unkeyed), F.regexp_like(F.col("_low"), F.col("pattern")))
                 .select(key, "skill"))
        found = found.unionByName(extra)
    return (found.groupBy(key)
            .agg(F.array_sort(F.collect_set("skill")).alias("skills")))


def mentioning(docs: DataFrame, dictionary: DataFrame, key: str = "job_id",
               text: str = "description") -> DataFrame:
    """(key): the distinct keys of texts in which at least one dictionary term
    occurs, under the same rule as ``extract_skills``.

    Only candidate (text, term) pairs are formed, by an inner equi-join of each
    text's distinct runs with the terms' first runs, so texts that name no term
    produce no row at all before the final distinct.
    """
    terms = _term_keys(dictionary)
    keyed = broadcast_bounded(terms.where(F.col("first_run") != ""))
    low = F.lower(F.coalesce(F.col(text), F.lit("")))
    runs = _term_runs(docs, keyed, key, text)
    hits = (runs.join(keyed, runs["run"] == keyed["first_run"])
            .where(F.col("single") | F.regexp_like(F.col("_low"), F.col("pattern"))).select(key))
    unkeyed = terms.where(F.col("first_run") == "")
    if unkeyed.limit(1).count() > 0:
        extra = (docs.select(F.col(key), low.alias("_low"))
                 .join(broadcast_bounded(unkeyed), F.regexp_like(F.col("_low"), F.col("pattern")))
                 .select(key))
        hits = hits.unionByName(extra)
    return hits.distinct()


def explode_skills(postings: DataFrame) -> DataFrame:
    """One row per posting and listed skill; items trimmed, empty ones dropped, repeats kept."""
    return postings.select("job_id", F.explode(skill_items("extracted_skills")).alias("skill"))


def posting_skill_sets(postings: DataFrame) -> DataFrame:
    """(job_id, skills): each posting's distinct listed skills, sorted by code point."""
    return postings.select("job_id", F.array_sort(F.array_distinct(
        F.coalesce(skill_items("extracted_skills"), F.array().cast("array<string>")))).alias("skills"))


def skill_frequency(postings: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` most listed skills (repeats counted), ties by name, numbered 1..n."""
    counts = explode_skills(postings).groupBy("skill").agg(F.count("*").alias("mentions"))
    return numbered_top(counts, [F.desc("mentions"), F.asc("skill")], n).select("position", "skill", "mentions")


def skilled_postings(postings: DataFrame) -> DataFrame:
    """Postings with a skill list (not NULL, not ''), in the columns the matching jobs use."""
    return (postings.where(F.col("extracted_skills").isNotNull() & (F.col("extracted_skills") != ""))
            .select("job_id", "job_title", "company", "title_category", "description",
                    "extracted_skills", "avg_salary_k", "experience_level"))


def _skill_shares(postings: DataFrame, key, name: str, total_name: str) -> DataFrame:
    """(name, skill, postings, total_name, share_pct): per value of ``key``, the
    postings listing each skill (a repeated item counts once) against all
    postings with that value, skill list or not.

    Both counts are grouped aggregates that combine inside every map task, so a
    skill or key value held by most postings is reduced before its shuffle; the
    join that brings them together is between aggregated rows.
    """
    rows = postings.select(key.alias(name), F.array_distinct(skill_items("extracted_skills")).alias("_s"))
    totals = rows.groupBy(F.col(name).alias("_k")).agg(F.count(F.lit(1)).alias(total_name))
    per = (rows.select(name, F.explode("_s").alias("skill"))
           .groupBy(name, "skill").agg(F.count(F.lit(1)).alias("postings")))
    # NULL is a key value of its own here, so the keys are matched null-safely.
    return (per.join(totals, per[name].eqNullSafe(totals["_k"]))
            .select(name, "skill", "postings", total_name,
                    (F.lit(100.0) * F.col("postings") / F.col(total_name)).alias("share_pct")))


def skill_demand_trend(postings: DataFrame) -> DataFrame:
    """(month, skill, postings, month_postings, share_pct): per UTC calendar month
    of ``posted_at``, how many postings list each skill and their share of the
    month's postings. Postings without a posting time are left out."""
    dated = postings.where(F.col("posted_at").isNotNull())
    return _skill_shares(dated, F.trunc(F.to_date("posted_at"), "month"), "month", "month_postings")


def skill_heatmap(postings: DataFrame) -> DataFrame:
    """(state, skill, postings, state_postings, share_pct): per trimmed state (NULL
    kept as its own row), how many postings list each skill and their share of
    the state's postings."""
    return _skill_shares(postings, F.trim("state"), "state", "state_postings")


def trending_skills(postings: DataFrame, min_postings: int = 10) -> DataFrame:
    """Skills whose share of monthly postings rises fastest: (skill, postings,
    months, avg_share_pct, slope_pct_per_month, r2, trend_rank).

    For every calendar month with postings, a skill's share is 100 times the
    postings listing it over all postings of the month, 0 when it is absent.
    ``slope_pct_per_month`` is the least-squares slope of that share against
    the month number (percentage points per month), ``r2`` the fit's R squared
    (NULL for a constant share). Skills need ``min_postings`` postings.

    Months where a skill is absent add nothing to its sums of y, xy and y^2, so
    the fit needs only the skill's present months plus the month count, mean
    and spread of x shared by all skills: no skill-by-month spine is built.
    """
    month = F.trunc(F.to_date("posted_at"), "month")
    dated = postings.where(F.col("posted_at").isNotNull())
    totals = dated.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("_t"))
    # The month statistics are windows over the few monthly rows, inside the
    # plan, so no separate pass over the postings computes them first.
    every = Window.partitionBy()
    x = F.months_between("month", F.min("month").over(every)).cast("double")
    months = (totals.withColumn("_x", x)
              .withColumn("_m", F.count(F.lit(1)).over(every))
              .withColumn("_xm", F.avg("_x").over(every))
              .withColumn("_sxx", F.var_pop("_x").over(every) * F.col("_m")))
    per = (dated.select(month.alias("month"), F.explode(F.array_distinct(skill_items("extracted_skills")))
                        .alias("skill"))
           .groupBy("month", "skill").agg(F.count(F.lit(1)).alias("_c")))
    y = F.lit(100.0) * F.col("_c") / F.col("_t")
    sums = (per.join(months, "month")
            .groupBy("skill")
            .agg(F.sum("_c").alias("postings"), F.sum(y).alias("_sy"), F.sum(y * F.col("_x")).alias("_sxy"),
                 F.sum(y * y).alias("_syy"), F.first("_m").alias("_m"), F.first("_xm").alias("_xm"),
                 F.first("_sxx").alias("_sxx"))
            .where(F.col("postings") >= min_postings))
    m = F.col("_m").cast("double")
    sxy = F.col("_sxy") - F.col("_xm") * F.col("_sy")
    syy = F.col("_syy") - F.col("_sy") * F.col("_sy") / m
    has_spread = F.col("_sxx") > 0
    slope = F.when(has_spread, sxy / F.col("_sxx"))
    r2 = F.when(has_spread & (syy > 1e-12), sxy * sxy / (F.col("_sxx") * syy))
    fits = sums.select("skill", "postings", F.col("_m").cast("bigint").alias("months"),
                       (F.col("_sy") / m).alias("avg_share_pct"),
                       slope.alias("slope_pct_per_month"), r2.alias("r2"))
    return rank_desc(fits, "slope_pct_per_month", "trend_rank")


def skill_growth_by_year(postings: DataFrame, min_total: int = 10) -> DataFrame:
    """Growth of each listed skill between the first and last posting year, ranked.

    First and last year are those of all postings; a skill needs ``min_total``
    mentions over all years.
    """
    yr = F.year("posted_at")
    lo, hi = scalars(postings, F.min(yr), F.max(yr))
    items = postings.select(F.explode(skill_items("extracted_skills")).alias("skill"), yr.alias("y"))
    per = (items.groupBy("skill")
           .agg(F.count_if(F.col("y") == F.lit(lo)).alias("first_year_mentions"),
                F.count_if(F.col("y") == F.lit(hi)).alias("last_year_mentions"),
                F.count("*").alias("total_mentions"))
           .where(F.col("total_mentions") >= min_total))
    first, last = F.col("first_year_mentions"), F.col("last_year_mentions")
    growth = per.select("skill", first, last, (last - first).alias("net_growth"),
                        F.round((F.try_divide(last.cast("double"), first.cast("double")) - 1.0) * 100.0, 1)
                        .alias("pct_growth"), "total_mentions")
    return rank_desc(growth, "net_growth", "growth_rank")
