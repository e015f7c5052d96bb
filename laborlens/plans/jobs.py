"""Runnable jobs: each reads the input tables it needs from a folder of Parquet
tables and returns the operator's result as a lazy DataFrame.

Every function has the signature ``(spark, folder) -> DataFrame`` and is named
after the result it produces, so a scheduler (or a notebook) can call any of
them the same way.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from laborlens.operators import (benchmark, cleaning, clustering, dashboards, forecast, matching, measures, profiling,
                                 salaries, skills, summaries, text, trends, validation, views)
from laborlens.session import ensure_utc, shared_dir, work_dir
from laborlens.streaming import alerts, feed
from laborlens.sources import marts, tables, versions
from laborlens.sources.tables import read_table, read_tables


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, folder, name)


def _tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    ensure_utc(spark)
    return read_tables(spark, folder)


# Analytical views ---------------------------------------------------------

def role_growth(spark: SparkSession, folder: str) -> DataFrame:
    return views.role_growth(_t(spark, folder, "salary_records"))


def role_year_panel(spark: SparkSession, folder: str) -> DataFrame:
    return views.role_year_panel(_t(spark, folder, "salary_records"))


def city_job_counts(spark: SparkSession, folder: str) -> DataFrame:
    return views.city_job_counts(_t(spark, folder, "city_listings"))


def top_analyst_companies(spark: SparkSession, folder: str) -> DataFrame:
    return views.top_analyst_companies(_t(spark, folder, "job_postings"))


def work_mode_split(spark: SparkSession, folder: str) -> DataFrame:
    return views.work_mode_split(_t(spark, folder, "city_listings"))


def experience_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return views.experience_distribution(_t(spark, folder, "salary_records"))


def salary_by_skill(spark: SparkSession, folder: str) -> DataFrame:
    return views.salary_by_skill(_t(spark, folder, "job_postings"))


def salary_by_location(spark: SparkSession, folder: str) -> DataFrame:
    return views.salary_by_location(_t(spark, folder, "salary_records"))


def salary_by_company_size(spark: SparkSession, folder: str) -> DataFrame:
    return views.salary_by_company_size(_t(spark, folder, "salary_records"))


def skill_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return views.skill_cooccurrence(_t(spark, folder, "job_skill_links"), _t(spark, folder, "skill_codes"))


def top_skill_per_role(spark: SparkSession, folder: str) -> DataFrame:
    return views.top_skill_per_role(_t(spark, folder, "job_postings"))


# Measures -----------------------------------------------------------------

def sliced_salary_measures(spark: SparkSession, folder: str) -> DataFrame:
    return measures.sliced_salary_measures(_t(spark, folder, "salary_records"))


def distinct_entity_counts(spark: SparkSession, folder: str) -> DataFrame:
    return measures.distinct_entity_counts(_t(spark, folder, "job_postings"), _t(spark, folder, "city_listings"))


def yoy_posting_growth(spark: SparkSession, folder: str) -> DataFrame:
    return measures.yoy_posting_growth(_t(spark, folder, "salary_records"))


def yoy_salary_growth(spark: SparkSession, folder: str) -> DataFrame:
    return measures.yoy_salary_growth(_t(spark, folder, "salary_records"))


def avg_salary_by_experience(spark: SparkSession, folder: str) -> DataFrame:
    return measures.avg_salary_by_experience(_t(spark, folder, "salary_records"))


def mart_measures(spark: SparkSession, folder: str) -> DataFrame:
    return measures.mart_measures(views.build_views(_tables(spark, folder)))


def ai_impact_measures(spark: SparkSession, folder: str) -> DataFrame:
    return measures.ai_impact_measures(_t(spark, folder, "ai_job_market"), _t(spark, folder, "ai_task_impact"))


def kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    return measures.kpi_cards(_t(spark, folder, "salary_records"), _t(spark, folder, "job_postings"),
                              _t(spark, folder, "ai_job_market"), _t(spark, folder, "ai_task_impact"))


# Dashboard datasets -------------------------------------------------------

def experience_counts_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.experience_counts_by_year(_t(spark, folder, "salary_records"))


def remote_trends(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.remote_trends(_t(spark, folder, "salary_records"))


def salary_trends(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.salary_trends(_t(spark, folder, "salary_records"))


def country_salary(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.country_salary(_t(spark, folder, "salary_records"))


def experience_salary(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.experience_salary(_t(spark, folder, "salary_records"))


def skill_demand_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.skill_demand_by_category(_t(spark, folder, "job_postings"))


def locations_in_quartile(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.locations_in_quartile(views.salary_by_location(_t(spark, folder, "salary_records")))


def top_hiring_companies(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.top_hiring_companies(views.top_analyst_companies(_t(spark, folder, "job_postings")))


def company_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.company_scorecard(_t(spark, folder, "job_postings"))


def ai_skill_demand(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.ai_skill_demand(_t(spark, folder, "ai_job_market"))


def ai_workload_by_domain(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.ai_workload_by_domain(_t(spark, folder, "ai_task_impact"))


def growth_projection_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.growth_projection_by_industry(_t(spark, folder, "ai_job_market"))


# Profiling and correlation ------------------------------------------------

def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.column_profile(_t(spark, folder, "salary_records"))


def missing_share(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.missing_share(_t(spark, folder, "job_postings"))


def salary_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.histogram(_t(spark, folder, "salary_records"), "salary_in_usd", bins=50)


def salary_density(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.density_curve(_t(spark, folder, "salary_records"), "salary_in_usd", grid=200, bins=50)


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.box_stats(_t(spark, folder, "salary_records"), "salary_in_usd", "experience_level")


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.top_categories(_t(spark, folder, "salary_records"), "job_title", n=10)


def yearly_trends(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.yearly_trends(_t(spark, folder, "salary_records"))


def experience_mix(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.experience_mix(_t(spark, folder, "salary_records"))


def encode_features(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.encode_features(_t(spark, folder, "salary_records"))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.correlation_matrix(profiling.encode_features(_t(spark, folder, "salary_records")))


def salary_drivers(spark: SparkSession, folder: str) -> DataFrame:
    features = profiling.encode_features(_t(spark, folder, "salary_records"))
    return profiling.salary_drivers(profiling.correlation_matrix(features, target="salary_in_usd"))


def rating_salary_fit(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.rating_salary_fit(_t(spark, folder, "job_postings"))


# Text and skills ----------------------------------------------------------

def skill_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return skills.skill_dictionary(_t(spark, folder, "skill_terms"))


def extract_skills(spark: SparkSession, folder: str) -> DataFrame:
    return skills.extract_skills(_t(spark, folder, "job_postings"),
                                 skills.skill_dictionary(_t(spark, folder, "skill_terms")))


def explode_skills(spark: SparkSession, folder: str) -> DataFrame:
    return skills.explode_skills(_t(spark, folder, "job_postings"))


def skill_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return skills.skill_frequency(_t(spark, folder, "job_postings"))


def skilled_postings(spark: SparkSession, folder: str) -> DataFrame:
    return skills.skilled_postings(_t(spark, folder, "job_postings"))


def skill_growth_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return skills.skill_growth_by_year(_t(spark, folder, "job_postings"))


def skill_demand_trend(spark: SparkSession, folder: str) -> DataFrame:
    return skills.skill_demand_trend(_t(spark, folder, "job_postings"))


def trending_skills(spark: SparkSession, folder: str) -> DataFrame:
    return skills.trending_skills(_t(spark, folder, "job_postings"))


def skill_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return skills.skill_heatmap(_t(spark, folder, "job_postings"))


def top_terms(spark: SparkSession, folder: str) -> DataFrame:
    return text.top_terms(_t(spark, folder, "job_postings"))


def tfidf_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return text.tfidf_vectors(_t(spark, folder, "job_postings"))


def job_search(spark: SparkSession, folder: str) -> DataFrame:
    return text.job_search(_t(spark, folder, "job_postings"))


# Forecasts ----------------------------------------------------------------

def linear_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.linear_forecast(_t(spark, folder, "salary_records"))


def quadratic_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.quadratic_forecast(_t(spark, folder, "salary_records"))


def forecast_by_level(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_by_level(_t(spark, folder, "salary_records"))


def naive_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.naive_forecast(_t(spark, folder, "salary_records"))


def skill_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.skill_demand_forecast(_t(spark, folder, "job_postings"))


def smoothing_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.smoothing_forecast(_t(spark, folder, "salary_records"))


# Summaries ----------------------------------------------------------------

def executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.executive_summary(_t(spark, folder, "salary_records"))


def skill_demand_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.skill_demand_summary(_t(spark, folder, "job_postings"))


# Skill clustering ---------------------------------------------------------

def skill_incidence(spark: SparkSession, folder: str) -> DataFrame:
    return clustering.skill_incidence(_t(spark, folder, "job_postings"))


def skill_cooccurrence_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return clustering.skill_cooccurrence_matrix(skill_incidence(spark, folder))


def skill_profiles(spark: SparkSession, folder: str) -> DataFrame:
    incidence = skill_incidence(spark, folder)
    return clustering.skill_profiles(incidence, clustering.skill_cooccurrence_matrix(incidence))


def standardize_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return clustering.standardize_profiles(skill_profiles(spark, folder))


def silhouette_scan(spark: SparkSession, folder: str) -> DataFrame:
    return clustering.silhouette_scan(standardize_profiles(spark, folder))


def skill_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return clustering.skill_clusters(standardize_profiles(spark, folder))


def skill_projection(spark: SparkSession, folder: str) -> DataFrame:
    incidence = skill_incidence(spark, folder)
    return clustering.skill_projection(incidence, clustering.skill_cooccurrence_matrix(incidence))


def cluster_members(spark: SparkSession, folder: str) -> DataFrame:
    return clustering.cluster_members(skill_clusters(spark, folder))


# Matching and career guidance ---------------------------------------------

def _dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return skills.skill_dictionary(_t(spark, folder, "skill_terms"))


def skill_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return matching.skill_overlap(_t(spark, folder, "candidate_resumes"), _t(spark, folder, "job_postings"),
                                  _dictionary(spark, folder))


def text_similarity(spark: SparkSession, folder: str) -> DataFrame:
    return matching.text_similarity(_t(spark, folder, "candidate_resumes"), _t(spark, folder, "job_postings"))


def match_resumes(spark: SparkSession, folder: str) -> DataFrame:
    return matching.match_resumes(_t(spark, folder, "candidate_resumes"), _t(spark, folder, "job_postings"),
                                  _dictionary(spark, folder))


def best_match(spark: SparkSession, folder: str) -> DataFrame:
    return matching.best_match(match_resumes(spark, folder))


def role_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return matching.role_profiles(_t(spark, folder, "job_postings"))


def role_similarity(spark: SparkSession, folder: str) -> DataFrame:
    return matching.role_similarity(role_profiles(spark, folder))


def career_paths(spark: SparkSession, folder: str) -> DataFrame:
    return matching.career_paths(_t(spark, folder, "candidate_resumes"), role_profiles(spark, folder),
                                 _dictionary(spark, folder))


def skill_gap(spark: SparkSession, folder: str) -> DataFrame:
    return matching.skill_gap(_t(spark, folder, "candidate_resumes"), _t(spark, folder, "job_postings"),
                              _dictionary(spark, folder))


def priority_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return matching.priority_gaps(skill_gap(spark, folder))


# Listing trends and approximate statistics ---------------------------------

def monthly_new_postings(spark: SparkSession, folder: str) -> DataFrame:
    return trends.monthly_new_postings(_t(spark, folder, "city_listings"))


def company_hiring_growth(spark: SparkSession, folder: str) -> DataFrame:
    return trends.company_hiring_growth(_t(spark, folder, "city_listings"))


def jobs_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return trends.jobs_by_state(_t(spark, folder, "city_listings"))


def ai_job_share(spark: SparkSession, folder: str) -> DataFrame:
    return trends.ai_job_share(_t(spark, folder, "job_postings"),
                               skills.skill_dictionary(_t(spark, folder, "skill_terms")))


def regional_hiring_index(spark: SparkSession, folder: str) -> DataFrame:
    return trends.regional_hiring_index(_t(spark, folder, "city_listings"))


def approx_salary_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return trends.approx_salary_quantiles(_t(spark, folder, "salary_records"))


def approx_distinct_companies(spark: SparkSession, folder: str) -> DataFrame:
    return trends.approx_distinct_companies(_t(spark, folder, "city_listings"))


# Tables, SQL and published marts --------------------------------------------

_OWN_TABLES = ("salary_records", "job_postings", "city_listings", "job_skill_links", "skill_codes",
               "skill_terms", "ai_job_market", "ai_task_impact", "candidate_resumes", "scraped_postings")
_VIEW_TABLES = ("salary_records", "job_postings", "city_listings", "job_skill_links", "skill_codes")

# A sample ad-hoc question over the views: the best-paid listed skills, with the
# posting category for which each is the most frequent skill, if any.
DEFAULT_VIEW_SQL = """
SELECT s.skill, s.job_count, s.avg_salary_k, s.salary_rank, t.title_category AS top_skill_of
FROM salary_by_skill s LEFT JOIN top_skill_per_role t ON t.skill = s.skill
ORDER BY s.salary_rank, s.skill
"""


def table_inventory(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return tables.table_inventory(tables.read_tables(spark, folder, _OWN_TABLES))


def sql_over_views(spark: SparkSession, folder: str, query: str = DEFAULT_VIEW_SQL) -> DataFrame:
    ensure_utc(spark)
    inputs = tables.read_tables(spark, folder, _VIEW_TABLES)
    return tables.sql_over_views(spark, inputs, views.build_views(inputs), query)


def publish_dashboard_marts(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    ensure_utc(spark)
    inputs = tables.read_tables(spark, folder, _VIEW_TABLES)
    return marts.publish_marts(spark, views.build_views(inputs), path or work_dir(spark, "dashboard_marts"))


# Feed ingestion, salary upserts and live counts ------------------------------

def _source_key(folder: str) -> str:
    """A folder name for tables maintained from one input folder."""
    return hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:16]


def _kept_table(spark: SparkSession, folder: str, name: str) -> str:
    """Where the versions of table ``name`` made from ``folder`` lie."""
    return f"{shared_dir(spark, name)}/{_source_key(folder)}"


def _quarantine(spark: SparkSession, folder: str, raw: DataFrame) -> DataFrame:
    """Write the quarantine table and its per-reason counts; return the stored table."""
    stored = versions.publish(feed.feed_quarantine(raw), _kept_table(spark, folder, "feed_quarantine"))
    versions.publish(feed.quarantine_counts(stored), _kept_table(spark, folder, "feed_quarantine_counts"))
    return stored


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return _quarantine(spark, folder, _t(spark, folder, "scraped_postings"))


def posting_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every scraped posting; each run writes the whole history anew."""
    history = feed.posting_history(_t(spark, folder, "scraped_postings"))
    return versions.publish(history, _kept_table(spark, folder, "posting_history"))


def clean_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Postings with one spelling per category, company and state, written as a table."""
    cleaned = cleaning.clean_postings(_t(spark, folder, "job_postings"))
    return versions.publish(cleaned, _kept_table(spark, folder, "clean_postings"))


def certification_trends(spark: SparkSession, folder: str) -> DataFrame:
    return trends.certification_trends(*[_t(spark, folder, name) for name in (
        "job_postings", "posting_requirements", "certification_terms")])


def ingest_scraped_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the invalid fetches, then merge the fetches not merged before
    into the clean posting table.

    The posting table and the ids of the fetches already merged form one
    versioned table under the shared folder. Fetches whose id was merged in an
    earlier run (a re-delivery, or a rerun over the same feed) are dropped by an
    anti-join; the rest are reduced to their latest version per posting key and
    merged, so every key keeps its latest version and its fetch count adds up.
    """
    raw = _t(spark, folder, "scraped_postings")
    _quarantine(spark, folder, raw)
    base = f"{shared_dir(spark, 'feed')}/ingest/{_source_key(folder)}"
    last = versions.latest(spark, base)
    if last is None:
        new, current, seen = raw, None, None
    else:
        seen = spark.read.parquet(f"{last}/fetches")
        new = raw.join(seen, "fetch_id", "left_anti")
        if new.isEmpty():
            return spark.read.parquet(f"{last}/postings")
        current = spark.read.parquet(f"{last}/postings")
    incoming = feed.latest_postings(new)
    merged = incoming if current is None else feed.merge_latest(current, incoming)
    fetches = new.select("fetch_id").distinct()
    if seen is not None:
        fetches = seen.unionByName(fetches)
    target = versions.next_version(spark, base)
    merged.write.mode("errorifexists").parquet(f"{target}/postings")
    fetches.write.mode("errorifexists").parquet(f"{target}/fetches")
    versions.commit(spark, target)
    return spark.read.parquet(f"{target}/postings")


def upsert_salary_records(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the salary records of ``folder`` into the current salary table kept
    under the shared folder (one row per record_id, latest report wins) and
    return the new current table. Rerunning a batch gives the same table."""
    base = f"{shared_dir(spark, 'salaries')}/current/{_source_key(folder)}"
    last = versions.latest(spark, base)
    current = None if last is None else spark.read.parquet(f"{last}/records")
    merged = salaries.upsert_salary_records(current, _t(spark, folder, "salary_records"))
    target = versions.next_version(spark, base)
    merged.write.mode("errorifexists").parquet(f"{target}/records")
    versions.commit(spark, target)
    return spark.read.parquet(f"{target}/records")


def _feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return feed.read_feed_table_stream(spark, tables.table_path(folder, "scraped_postings"))


def _stream_run(spark: SparkSession, folder: str, name: str, *others: str) -> str:
    """Where the checkpoint and sink of a stream over the feed lie.

    A stream knows the files it has read by their paths. A feed of one file that was
    written anew would pass for read, so each state of such a file has a run of its own.
    The same holds for ``others``, the tables that the feed is joined with.
    """
    stamps = [versions.file_stamp(spark, tables.table_path(folder, t)) for t in ("scraped_postings", *others)]
    return "/".join([_kept_table(spark, folder, name), *filter(None, stamps)])


def stream_feed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Fetches and postings per source and hour; a later run over a folder of files goes on where the last one stopped."""
    run = _stream_run(spark, folder, "stream_feed_counts")
    feed.run_to_sink(feed.feed_window_counts(_feed_stream(spark, folder)), f"{run}/sink", f"{run}/checkpoint",
                     "feed_counts")
    return feed.read_sink(spark, f"{run}/sink", ["window_start", "source"], feed.WINDOW_COUNTS_SCHEMA)


def stream_skill_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions per skill and day; a later run over a folder of files goes on where the last one stopped."""
    run = _stream_run(spark, folder, "stream_skill_mentions")
    feed.run_to_sink(feed.skill_day_counts(_feed_stream(spark, folder)), f"{run}/sink", f"{run}/checkpoint",
                     "skill_mentions")
    return feed.read_sink(spark, f"{run}/sink", ["day", "skill"], feed.SKILL_COUNTS_SCHEMA)


def stream_job_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The postings each candidate was alerted to. A later run over a folder of files goes on where
    the last one stopped; resumes added to a folder of files hear of postings fetched since."""
    resumes = versions.publish(
        matching.resume_skills(_t(spark, folder, "candidate_resumes"), _dictionary(spark, folder)),
        _kept_table(spark, folder, "resume_skills"))
    run = _stream_run(spark, folder, "stream_job_alerts", "candidate_resumes", "skill_terms")
    feed.run_to_sink(alerts.offers(_feed_stream(spark, folder)), f"{run}/sink", f"{run}/checkpoint", "job_alerts",
                     lambda batch, number: alerts.new_alerts(batch, resumes, f"{run}/sink", number))
    return alerts.read_alerts(spark, f"{run}/sink")


# Checks and benchmarks -------------------------------------------------------

def validate_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per table and rule; each table's violating rows are written to a quarantine table."""
    inputs, counts = _tables(spark, folder), None
    for name, rules in validation.table_rules(inputs).items():
        broken = versions.publish(validation.broken_rules(inputs[name], **rules),
                                  _kept_table(spark, folder, f"quarantine/{name}"))
        own = validation.violation_counts(name, inputs[name].count(), broken, validation.rule_names(rules))
        counts = own if counts is None else counts.unionByName(own)
    return counts


def salary_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Each current salary of the latest year against what earlier years let expect."""
    return benchmark.salary_benchmark(salaries.upsert_salary_records(None, _t(spark, folder, "salary_records")))
