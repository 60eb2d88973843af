"""Relational-database sinks: append, per-run staging tables and a staged
merge committed in one transaction.

Bulk data always moves through Spark's JDBC writer, in parallel from the
executors (``numPartitions`` and ``batchsize`` bound the connections and the
batch size). Only the short set-based statements (MERGE, statistics refresh,
DROP) go through a DB-API connection on the driver, which the caller supplies
with ``connect``; credentials travel only in the options and are never
logged. Identifiers are always double-quoted.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


def quote_ident(name: str) -> str:
    """A double-quoted SQL identifier; a dotted name quotes each part."""
    return ".".join('"' + part.replace('"', '""') + '"' for part in name.split("."))


def jdbc_append(df: DataFrame, url: str, table: str, options: dict[str, str]) -> None:
    """Append rows to an existing table; existing rows are kept and any
    failure raises."""
    df.write.mode("append").options(**options).jdbc(url, quote_ident(table))


def staging_name(base_table: str, run_id: str | None = None) -> str:
    """A staging table name unique to one run: stg_<base>_<run id>."""
    base = base_table.split(".")[-1]
    return f"stg_{base}_{run_id or uuid.uuid4().hex[:12]}"


def create_staging(df: DataFrame, url: str, base_table: str, options: dict[str, str],
                   schema: str | None = None, run_id: str | None = None) -> str:
    """Create a new staging table from the DataFrame's schema and fill it.

    The table is created by Spark's JDBC dialect mapping of every column
    (``createTableColumnTypes`` in ``options`` overrides single columns); a
    column type the dialect cannot map fails the call. The name is new for
    each run, so runs never share a staging table. Returns the table name.
    """
    name = staging_name(base_table, run_id)
    full = f"{schema}.{name}" if schema else name
    df.limit(0).write.mode("errorifexists").options(**options).jdbc(url, quote_ident(full))
    df.write.mode("append").options(**options).jdbc(url, quote_ident(full))
    return full


def merge_statement(target: str, staging: str, keys: Sequence[str],
                    columns: Sequence[str]) -> str:
    """A MERGE that overwrites matched rows and inserts the others. Key
    parts compare with '=', so NULL keys never match; a target row matched
    by two staging rows makes the statement fail."""
    on = " AND ".join(f"t.{quote_ident(k)} = s.{quote_ident(k)}" for k in keys)
    values = [c for c in columns if c not in keys]
    sets = ", ".join(f"{quote_ident(c)} = s.{quote_ident(c)}" for c in values)
    cols = ", ".join(quote_ident(c) for c in columns)
    vals = ", ".join(f"s.{quote_ident(c)}" for c in columns)
    return (f"MERGE INTO {quote_ident(target)} AS t USING {quote_ident(staging)} AS s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})")


def staged_merge(df: DataFrame, url: str, target: str, keys: Sequence[str],
                 options: dict[str, str], connect: Callable[[], object],
                 schema: str | None = None, run_id: str | None = None) -> str:
    """Upsert ``df`` into ``target`` through a per-run staging table.

    Steps: bulk-write the rows to a new staging table; then, in one
    transaction, MERGE into the target, refresh its statistics and drop the
    staging table. On any failure the transaction is rolled back, the
    staging table is dropped, and the error is raised. Returns the staging
    table name that was used.
    """
    run_id = run_id or uuid.uuid4().hex[:12]
    staging = ".".join(filter(None, [schema, staging_name(target, run_id)]))
    conn = connect()
    try:
        staging = create_staging(df, url, target, options, schema=schema, run_id=run_id)
        cur = conn.cursor()
        cur.execute(merge_statement(target, staging, keys, df.columns))
        cur.execute(f"ANALYZE {quote_ident(target)}")
        cur.execute(f"DROP TABLE {quote_ident(staging)}")
        conn.commit()
    except Exception:
        log.error("merge into %s failed; rolling back and dropping %s", target, staging)
        conn.rollback()
        cur = conn.cursor()
        cur.execute(f"DROP TABLE IF EXISTS {quote_ident(staging)}")
        conn.commit()
        raise
    finally:
        conn.close()
    return staging
