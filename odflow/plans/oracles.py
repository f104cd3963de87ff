"""Reference SQL (DuckDB dialect) that states what some named queries return.

Each ``<query>.sql`` file beside this module computes the expected rows of the
query of the same name over views named after the input tables. The tests run
the SQL with DuckDB and compare. Queries whose result equals another query's
(a job and its report, a stream and its batch version) share that SQL.
"""

from __future__ import annotations

from importlib import resources

# Queries whose expected rows are those of another query.
SAME_RESULT_AS = {
    "ride_count_job": "ride_count_report",
    "text_sink_roundtrip": "ride_count_report",
    "streaming_pair_counts": "pair_counts",
    "streaming_export_pair_counts": "export_pair_counts",
}


def reference_sql(name: str) -> str:
    """The DuckDB SQL for query ``name``."""
    file_name = SAME_RESULT_AS.get(name, name) + ".sql"
    return resources.files("odflow.plans").joinpath(file_name).read_text()
