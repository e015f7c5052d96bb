"""Independent SQL statements of what some jobs return, for checking them.

Each ``operators/sql/<job>.sql`` file states a job's result in plain SQL over
the input tables registered as views under their table names (DuckDB dialect).
``{stop_words}`` in a statement is replaced by the default stop-word list as a
SQL list of strings.
"""

from __future__ import annotations

from importlib import resources


def sql_names() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    folder = resources.files("laborlens.operators") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def needs_stop_words(name: str) -> bool:
    """Whether a job's statement can only be given together with the stop-word list."""
    return "{stop_words}" in (resources.files("laborlens.operators") / "sql" / f"{name}.sql").read_text()


def sql_text(name: str, stop_words: list[str] | None = None) -> str:
    """The statement for job ``name``, with the stop-word list filled in when used."""
    text = (resources.files("laborlens.operators") / "sql" / f"{name}.sql").read_text()
    if "{stop_words}" in text:
        if stop_words is None:
            raise ValueError(f"{name} needs the stop-word list")
        quoted = ", ".join("'" + w.replace("'", "''") + "'" for w in stop_words)
        text = text.replace("{stop_words}", quoted)
    return text
