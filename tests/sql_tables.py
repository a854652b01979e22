"""DuckDB views over a tables folder, for comparing job results with their SQL statements."""

import os

TABLES = [
    "entity_extract", "block_extract", "allocation_extract", "served_blocks", "served_allocations",
]


def duck(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
