"""Reference SQL definitions of job and report results, in the DuckDB dialect.

Each definition is in the ``sql`` folder next to the code it describes. The queries favor clarity over
scalability and assume the default rules, and the tests validate the Spark output against them.
They expect each input table to be registered as a view of the same name.
"""

from importlib.resources import files


def load_sql_definition(package: str, name: str) -> str:
    """Load ``sql/<name>.sql`` from a package and prepend the shared views so that it is ready to run."""
    return with_shared_views(
        files(package).joinpath(f"sql/{name}.sql").read_text(encoding="utf-8")
    )


def with_shared_views(query: str) -> str:
    """Prefix a query with the views shared by all definitions, such as ``tags`` and ``tag_sets``."""
    views = (
        files("tagshelf").joinpath("sql/shared_views.sql").read_text(encoding="utf-8")
    )
    return f"{views}SELECT * FROM (\n{query}\n)"
