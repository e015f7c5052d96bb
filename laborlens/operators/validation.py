"""Rules that the input tables should keep, and the rows that break them.

A rule is a condition on a row, a lookup in another table or the demand that no row comes
twice. NULL in a tested column breaks no rule, and text is compared exactly.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlens.functions.columns import LEVEL_CODES, SIZE_RANKS
from laborlens.functions.plan import broadcast_bounded

REPEAT = "repeat"
REMOTE_RATIOS = (0, 50, 100)
RATINGS = (1, 5)


def broken_rules(table: DataFrame, rules: Mapping[str, Column], unique: bool = False,
                 lookups: Mapping[str, tuple[str, DataFrame]] | None = None) -> DataFrame:
    """The columns of ``table`` with ``rule`` and ``copies``: one row for each rule that a row
    breaks, equal rows once with their number.

    ``rules`` gives the condition that breaks each rule. ``lookups`` gives a column and a table
    of one column whose values it may have. With ``unique``, all copies of a row but one break
    the rule ``repeat``. Equal rows are counted first, inside the tasks that read them, so a row
    that comes very often is looked up and written once.
    """
    columns, lookups = table.columns, lookups or {}
    counted = table.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")) if unique else table.withColumn("_n", F.lit(1))
    broken = {name: F.when(condition, F.col("_n")) for name, condition in rules.items()}
    for i, (name, (column, allowed)) in enumerate(lookups.items()):
        values = allowed.toDF("_v").where("_v IS NOT NULL").distinct().select(F.col("_v").alias(f"_v{i}"))
        counted = counted.join(values, F.col(column) == F.col(f"_v{i}"), "left")
        broken[name] = F.when(F.col(column).isNotNull() & F.col(f"_v{i}").isNull(), F.col("_n"))
    if unique:
        broken[REPEAT] = F.when(F.col("_n") > 1, F.col("_n") - 1)
    found = F.array(*[F.struct(F.lit(name).alias("rule"), times.cast("bigint").alias("copies"))
                      for name, times in broken.items()])
    return (counted.select(*columns, F.explode(F.filter(found, lambda b: b.copies.isNotNull())).alias("_b"))
            .select(*columns, "_b.*"))


def table_rules(tables: Mapping[str, DataFrame]) -> dict[str, dict]:
    """The rules of each checked table, as arguments of ``broken_rules``."""
    c = F.col
    return {
        "salary_records": {"unique": True, "rules": {
            "level": ~c("experience_level").isin(*LEVEL_CODES), "size": ~c("company_size").isin(*SIZE_RANKS),
            "remote": ~c("remote_ratio").isin(*REMOTE_RATIOS)}},
        # A rating that is not a number is in no range.
        "job_postings": {"rules": {"rating": ~c("rating").between(*RATINGS)}},
        "city_listings": {"rules": {"time": c("scraped_at") < c("posted_at")}},
        "job_skill_links": {"unique": True, "rules": {}, "lookups": {
            "listing": ("job_id", tables["city_listings"].select("listing_id")),
            "function": ("skill_abr", broadcast_bounded(tables["skill_codes"].select("skill_abr")))}},
        "candidate_resumes": {"rules": {}, "lookups": {
            "category": ("target_category", tables["job_postings"].select("title_category"))}},
    }


def rule_names(rules: Mapping) -> list[str]:
    """The names of a table's rules, for one value of ``table_rules``."""
    return [*rules["rules"], *rules.get("lookups", {}), *([REPEAT] if rules.get("unique") else [])]


def violation_counts(name: str, n_rows: int, broken: DataFrame, names: list[str]) -> DataFrame:
    """(table_name, rule, rows_checked, violations) for every rule of a table, also those without
    violations; ``broken`` is the result of ``broken_rules``."""
    sums = broken.agg(*[F.coalesce(F.sum(F.when(F.col("rule") == rule, F.col("copies"))), F.lit(0)).alias(f"_{i}")
                        for i, rule in enumerate(names)])
    return sums.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"),
                 F.lit(n_rows).cast("bigint").alias("rows_checked"), F.col(f"_{i}").cast("bigint").alias("violations"))
        for i, rule in enumerate(names)])))
