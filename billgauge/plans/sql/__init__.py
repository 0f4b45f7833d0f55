"""DuckDB SQL reference implementations that the tests compare the queries against.

The statements favour clarity over scalability. They may use the CTEs in ``shared_relations.sql``
and expect the input tables to be registered by name.
"""

from importlib import resources

_SHARED_RELATIONS_NAME = "shared_relations"


def _read_sql_file(name: str) -> str:
    return (resources.files(__name__) / f"{name}.sql").read_text("utf-8")


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    file_names = (file.name for file in resources.files(__name__).iterdir())
    sql_names = {
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    }
    return sorted(sql_names - {_SHARED_RELATIONS_NAME})


def load_statement(query_name: str) -> str:
    """Load the named query's SQL statement, including the shared CTEs."""
    return with_shared_relations(_read_sql_file(query_name))


def with_shared_relations(select_sql: str) -> str:
    """Wrap a SELECT in a statement that defines the shared CTEs."""
    return f"WITH\n{_read_sql_file(_SHARED_RELATIONS_NAME)}\nSELECT * FROM (\n{select_sql})"
