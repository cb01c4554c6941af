"""Expose every job as a ready-to-run query over a folder of tables.

A query takes `(spark, data_dir)`, runs its job with standard parameters and returns the result.
Jobs that write files use a new scratch folder, and the query returns the output read back from
there. For persistent output, call the job directly with your own paths.

`sql/` contains equivalent DuckDB SQL for the exact results; see `load_duckdb_sql`.
"""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from bizhours.queries import (
    changes,
    hours,
    nightly,
    places,
    predictions,
    quality,
    reviews,
    streams,
)

TOPICS = (nightly, hours, reviews, quality, places, changes, streams, predictions)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries keyed by name, in topic order."""
    return {
        name: query
        for topic in TOPICS
        for name, query in vars(topic).items()
        if inspect.isfunction(query)
        and inspect.getmodule(query) is topic
        and name[0] != "_"
    }


def load_duckdb_sql(name: str) -> str:
    """Load the statement in `sql/<name>.sql` and prepend the shared definitions.

    The input tables must be registered as views with the same names.
    """
    sql_dir = files(__name__) / "sql"
    shared, statement = (
        (sql_dir / f"{stem}.sql").read_text("utf-8") for stem in ("_shared", name)
    )
    return f"{shared}\nSELECT * FROM (\n{statement})"
