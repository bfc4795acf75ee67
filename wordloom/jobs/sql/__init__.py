"""Reference implementations of the jobs in DuckDB SQL, written for clarity rather than scale.

Each query reads the input tables as views of the same name and can use the CTEs in ``terms.sql``.
"""

from importlib.resources import files


def with_shared_ctes(query: str) -> str:
    """Wrap ``query`` in a complete statement that defines the shared CTEs."""
    return f"{_read('terms')}SELECT * FROM (\n{query})"


def build_job_sql(job_name: str) -> str:
    """Return the complete SQL statement for the named job."""
    return with_shared_ctes(_read(job_name))


def _read(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text()
