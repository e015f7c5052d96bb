"""Known answers for the narrative summaries, on small tables built here."""

from laborlens.operators import summaries

SALARY = ("work_year int, salary_in_usd bigint, experience_level string, remote_ratio int")
POSTINGS = ("job_id bigint, job_title string, company string, title_category string, description string, "
            "extracted_skills string, avg_salary_k double, experience_level string")


def test_executive_summary_figures_and_flat_change(spark):
    rows = [(2024, 100, "SE", 100), (2024, 300, "SE", 0), (2025, 200, "MI", 100), (2025, None, None, 50)]
    out = summaries.executive_summary(spark.createDataFrame(rows, SALARY)).first()
    assert out["total_rows"] == 4 and out["avg_salary"] == 200
    assert out["top_level"] == "Senior" and abs(out["top_level_pct"] - 200 / 3) < 1e-9
    assert out["remote_pct"] == 50 and out["latest_year"] == 2025
    assert out["yoy_change_pct"] == 0
    assert "fell 0.0%" in out["summary"]


def test_executive_summary_single_year_has_no_change(spark):
    out = summaries.executive_summary(spark.createDataFrame([(2025, 10, "EN", 0)], SALARY)).first()
    assert out["yoy_change_pct"] is None and "rose" not in out["summary"] and "fell" not in out["summary"]


def test_skill_demand_summary_majority_wording(spark):
    rows = [(1, "a", "c", "x", "", "Sql, Excel,", 1.0, "EN"), (2, "a", "c", "x", "", "Sql,Sql", 1.0, "EN"),
            (3, "a", "c", "x", "", "Python", 1.0, "EN"), (4, "a", "c", "x", "", "", 1.0, "EN"),
            (5, "a", "c", "x", "", None, 1.0, "EN")]
    out = summaries.skill_demand_summary(spark.createDataFrame(rows, POSTINGS)).first()
    assert out["postings"] == 3 and out["distinct_skills"] == 3
    assert out["top_skill"] == "Sql" and abs(out["top_skill_share_pct"] - 200 / 3) < 1e-9
    assert out["top_5"] == "Sql, Excel, Python"
    assert "majority" in out["summary"]


def test_executive_summary_by_group(spark):
    rows = [(2023, 100, "SE", 100), (2025, 150, "SE", 0), (2025, 250, "MI", 100), (None, 80, None, 100), (None, 90, None, 0)]
    out = {r["remote_ratio"]: r for r in
           summaries.executive_summary(spark.createDataFrame(rows, SALARY), by=["remote_ratio"]).collect()}
    full, none = out[100], out[0]
    assert (full["total_rows"], full["latest_year"], full["remote_pct"]) == (3, 2025, 100)
    assert full["yoy_change_pct"] == 150 and full["top_level"] == "Mid-level" and full["top_level_pct"] == 50
    assert (none["total_rows"], none["avg_salary"], none["yoy_change_pct"]) == (2, 120, None)
    by_year = summaries.executive_summary(spark.createDataFrame(rows, SALARY), by=["work_year"])
    assert {r["work_year"]: (r["total_rows"], r["top_level"]) for r in by_year.collect()} == {
        2023: (1, "Senior"), 2025: (2, "Mid-level"), None: (2, None)}


def test_skill_demand_summary_by_group(spark):
    rows = [(1, "a", "c", "x", "", "Sql,Excel", 1.0, "EN"), (2, "a", "c", "x", "", "Excel", 1.0, "EN"),
            (3, "a", "c", None, "", "R,R,Sql", 1.0, "EN"), (4, "a", "c", "y", "", "", 1.0, "EN")]
    out = summaries.skill_demand_summary(spark.createDataFrame(rows, POSTINGS), by=["title_category"]).collect()
    assert {(r["title_category"], r["postings"], r["distinct_skills"], r["top_skill"], r["top_skill_share_pct"], r["top_5"])
            for r in out} == {("x", 2, 2, "Excel", 100.0, "Excel, Sql"), (None, 1, 2, "R", 100.0, "R, Sql")}


def test_summaries_of_empty_tables(spark):
    salary = summaries.executive_summary(spark.createDataFrame([], SALARY)).first()
    assert salary["total_rows"] == 0 and salary["latest_year"] is None and salary["summary"]
    demand = summaries.skill_demand_summary(spark.createDataFrame([], POSTINGS)).first()
    assert demand["postings"] == 0 and demand["top_skill"] is None and demand["summary"]
