"""AI job share, the regional hiring index and the term-mention filter, on small
hand-built tables with odd rows, and against skill extraction on the test tables."""

import datetime as dt

from pyspark.sql import functions as F

from laborlens.operators import skills, trends
from laborlens.sources.tables import read_table

TERMS = "term string, skill string, sheet int, ord int"
POSTINGS = "job_id bigint, description string, extracted_skills string, state string, posted_at timestamp"
LISTINGS = "listing_id bigint, state string, posted_at timestamp"


def _ts(y, m, d=5):
    return dt.datetime(y, m, d, 12, 0, 0)


def _dictionary(spark):
    rows = [("machine learning", "Machine Learning", 1, 1), ("PyTorch", "Deep Learning", 1, 2),
            ("NLP", "Nlp", 1, 3), ("SQL", "Sql", 1, 4), ("Python", "Python", 2, 5)]
    return skills.skill_dictionary(spark.createDataFrame(rows, TERMS))


def test_ai_job_share_counts_list_or_text(spark):
    rows = [
        (1, "We use PyTorch daily", "Sql", "CA", _ts(2024, 1)),             # AI in text only
        (2, None, " Machine Learning ,Sql", " CA", _ts(2024, 1)),           # AI in list only, padded state
        (3, "pytorchx and nlp-heavy work", "", "CA", _ts(2024, 1)),          # 'nlp' at a boundary; pytorchx is not
        (4, "SQL and Python", None, "CA", _ts(2024, 1, 31)),                 # no AI
        (5, "Machine  Learning", "Machine Learning", None, _ts(2024, 2)),    # NULL state is its own group
        (6, "", "Deep Learning", "TX", _ts(2024, 2)),
        (7, "machine learning", None, "TX", None),                           # no posting time: left out
    ]
    postings = spark.createDataFrame(rows, POSTINGS)
    got = {(r["month"], r["state"]): (r["postings"], r["ai_postings"], r["ai_share_pct"])
           for r in trends.ai_job_share(postings, _dictionary(spark)).collect()}
    assert got == {
        (dt.date(2024, 1, 1), "CA"): (4, 3, 75.0),
        (dt.date(2024, 2, 1), None): (1, 1, 100.0),
        (dt.date(2024, 2, 1), "TX"): (1, 1, 100.0),
    }


def test_regional_hiring_index_fills_gaps_from_first_month(spark):
    rows = [(1, "CA", _ts(2024, 1)), (2, "CA", _ts(2024, 1)), (3, "CA", _ts(2024, 3)),
            (4, " CA", _ts(2024, 4)), (5, "TX", _ts(2024, 3)), (6, "TX", _ts(2024, 3)),
            (7, None, _ts(2024, 1)), (8, "TX", None)]
    listings = spark.createDataFrame(rows, LISTINGS)
    got = {(r["state"], r["month"]): (r["listings"], r["base_listings"], r["hiring_index"])
           for r in trends.regional_hiring_index(listings).collect()}
    assert got == {
        ("CA", dt.date(2024, 1, 1)): (2, 2, 100.0),
        ("CA", dt.date(2024, 2, 1)): (0, 2, 0.0),
        ("CA", dt.date(2024, 3, 1)): (1, 2, 50.0),
        ("CA", dt.date(2024, 4, 1)): (1, 2, 50.0),
        ("TX", dt.date(2024, 3, 1)): (2, 2, 100.0),
        ("TX", dt.date(2024, 4, 1)): (0, 2, 0.0),
    }


def test_mentioning_is_the_texts_with_extracted_skills(spark, sf001):
    postings = read_table(spark, sf001, "job_postings")
    dictionary = skills.skill_dictionary(read_table(spark, sf001, "skill_terms"))
    for part in (dictionary, dictionary.where(F.col("skill").isin(list(trends.AI_SKILLS)))):
        found = {r["job_id"] for r in skills.mentioning(postings, part).collect()}
        extracted = {r["job_id"] for r in skills.extract_skills(postings, part).where(F.size("skills") > 0).collect()}
        assert found == extracted and found
