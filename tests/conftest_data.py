"""Test-data locations and DuckDB views over the test tables."""

from __future__ import annotations

import os

import duckdb

PROJECT_TABLES = (
    "dex_entries", "evolved_list", "dex_pages", "image_responses", "stored_images",
    "image_manifest", "search_log", "score_requests", "name_rules", "archetypes",
)


def data_dir(name: str) -> str:
    """A test-data folder (sf0.001, sf0.01, sf0.1, odd) under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)



def duck_for(source_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every project table of ``source_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
