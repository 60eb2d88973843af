"""Named Parquet tables of a warehouse folder.

A table ``name`` lives at ``<base>/<name>.parquet``. Reads are lazy, so
Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.session import new_run_dir


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the session's checkpoint folder
    and read back.

    Later steps don't repeat the work, lost executors cost nothing, and Spark
    knows the size of what it reads: a join broadcasts it only if it is below
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


SNAPSHOT_COLUMNS = [
    "date_issued", "show_id", "media_type", "title", "country", "release_year",
    "duration", "listed_in", "description", "rating",
]

# The eight value columns of a snapshot row, in layout order.
SNAPSHOT_VALUE_COLUMNS = SNAPSHOT_COLUMNS[2:]

SNAPSHOT_SCHEMA = (
    "date_issued int, show_id string, media_type string, title string, country string, "
    "release_year int, duration string, listed_in string, description string, rating string"
)
