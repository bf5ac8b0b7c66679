"""Reference SQL implementations of every query that has an exact result.

The statements run on DuckDB against the input tables and share no code with the Spark plans. They serve as a
concise specification of each query, and the tests compare their results with Spark's.
"""

from importlib.resources import files
from string import Template


def statement(name: str) -> str:
    """Load `<name>.sql` as a self-contained SQL statement."""
    return prepend_shared_ctes(_render_sql(name))


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query that references them."""
    ctes = _render_sql(
        "shared_terms",
        typed_archive=_render_sql("typed_rows", source="trending_videos"),
        typed_feed=_render_sql("typed_rows", source="feed"),
        typed_files=_render_sql("typed_rows", source="file_records"),
        archive_title_groups=_render_sql("title_groups", source="snapshots"),
        delivered_title_groups=_render_sql("title_groups", source="delivered"),
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def _render_sql(name: str, **fragments: str) -> str:
    return Template(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    ).safe_substitute(fragments)
