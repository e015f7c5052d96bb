"""Declared schemas of the input tables and of the raw feed payload.

Every table is read with its schema instead of inferring one, so a scan only
touches the columns a query uses and a type drift fails loudly at read time.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SALARY_RECORDS = _struct(
    ("record_id", _L), ("work_year", _I), ("experience_level", _S), ("employment_type", _S),
    ("job_title", _S), ("role", _S), ("salary", _L), ("salary_currency", _S),
    ("salary_in_usd", _L), ("employee_residence", _S), ("remote_ratio", _I),
    ("company_location", _S), ("company_size", _S), ("reported_at", _TS),
)

JOB_POSTINGS = _struct(
    ("job_id", _L), ("job_title", _S), ("title_category", _S), ("company", _S), ("rating", _D),
    ("description", _S), ("extracted_skills", _S), ("avg_salary_k", _D),
    ("experience_level", _S), ("state", _S), ("posted_at", _TS),
)

CITY_LISTINGS = _struct(
    ("listing_id", _L), ("job_title", _S), ("company", _S), ("city", _S), ("state", _S),
    ("remote", _S), ("posted_at", _TS), ("scraped_at", _TS),
)

JOB_SKILL_LINKS = _struct(("job_id", _L), ("skill_abr", _S))

SKILL_CODES = _struct(("skill_abr", _S), ("skill_name", _S))

SKILL_TERMS = _struct(("term", _S), ("skill", _S), ("sheet", _I), ("ord", _I))

AI_JOB_MARKET = _struct(
    ("row_id", _L), ("job_title", _S), ("industry", _S), ("company_size", _S), ("location", _S),
    ("ai_adoption_level", _S), ("automation_risk", _S), ("required_skills", _S),
    ("salary_usd", _D), ("remote_friendly", _S), ("job_growth_projection", _S),
)

AI_TASK_IMPACT = _struct(
    ("row_id", _L), ("job_title", _S), ("domain", _S), ("tasks", _I), ("ai_models", _I),
    ("ai_workload_ratio", _D),
)

CANDIDATE_RESUMES = _struct(
    ("resume_id", _L), ("resume_text", _S), ("current_category", _S), ("target_category", _S),
    ("submitted_at", _TS),
)

SCRAPED_POSTINGS = _struct(("fetch_id", _L), ("source", _S), ("received_at", _TS), ("payload", _S))

TABLES: dict[str, T.StructType] = {
    "salary_records": SALARY_RECORDS,
    "job_postings": JOB_POSTINGS,
    "posting_requirements": T.StructType([T.StructField("job_id", _L), T.StructField("requirements", _S)]),
    "certification_terms": T.StructType([T.StructField("term", _S), T.StructField("certification", _S)]),
    "city_listings": CITY_LISTINGS,
    "job_skill_links": JOB_SKILL_LINKS,
    "skill_codes": SKILL_CODES,
    "skill_terms": SKILL_TERMS,
    "ai_job_market": AI_JOB_MARKET,
    "ai_task_impact": AI_TASK_IMPACT,
    "candidate_resumes": CANDIDATE_RESUMES,
    "scraped_postings": SCRAPED_POSTINGS,
}
