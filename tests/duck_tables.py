"""Comparison of results with DuckDB statements over the same tables."""

import datetime as dt

import duckdb

TABLES = ["titles", "snapshots", "members", "member_ids", "title_feed", "csv_lines", "files"]


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def canon(rows):
    def norm(v):
        if isinstance(v, float):
            return round(v, 9)
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        if isinstance(v, dt.datetime):
            return v.replace(tzinfo=None)
        return v
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)
