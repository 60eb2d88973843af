"""One best record per show from every source that speaks of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import is_blank
from marquee.functions.feed import parse_feed_lines, payload_columns, utc_timestamp_from_text
from marquee.plans.snapshot_jobs import normalized_columns
from marquee.sources.tables import SNAPSHOT_VALUE_COLUMNS, read_table

# Comes after every other age, for values without a valid day.
OLDEST = (1 << 63) - 1


def _age(day: Column) -> Column:
    """Smaller for later days; ``day`` is text like 2024-01-31."""
    start = utc_timestamp_from_text(F.concat(day, F.lit(" 00:00:00")))
    return F.coalesce(-F.unix_micros(start), F.lit(OLDEST))


def golden_records(snapshots: DataFrame, titles: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per show: each column has the latest usable value that any
    snapshot, delivery or upsert of the change feed gives for it.

    NULL, empty and blank values aren't usable. A snapshot row dates from its
    ``date_issued``, a delivered row from the yyyy/MM/dd folders of its file, an
    upsert from its ``updated_at``. At equal times the feed comes before
    deliveries, these before snapshots, and then the smallest value. Deletes
    don't count, so shows that left the catalog keep their record.

    Every value competes under one minimum, which is combined before the
    shuffle: a show with very many rows costs one row a task.
    """
    issued = F.regexp_replace(F.col("date_issued").cast("string"), r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3")
    of_days = snapshots.select("show_id", _age(issued).alias("age"), F.lit(3).alias("source"), *SNAPSHOT_VALUE_COLUMNS)

    folder = F.regexp_extract("source_file", r"(?:\A|/)([0-9]{4}/[0-9]{2}/[0-9]{2})/", 1)
    delivered = titles.select(_age(F.replace(folder, F.lit("/"), F.lit("-"))).alias("age"), F.lit(2).alias("source"),
                              *normalized_columns())

    upserts = (parse_feed_lines(feed).where("valid AND op = 'upsert'")
               .select("show_id", (-F.unix_micros("updated_at")).alias("age"), F.lit(1).alias("source"), *payload_columns())
               .withColumnRenamed("type", "media_type")
               .withColumn("listed_in", F.concat_ws(", ", "genres")).drop("genres"))

    candidates = (of_days.unionByName(delivered).unionByName(upserts, allowMissingColumns=True)
                  .where("show_id IS NOT NULL"))
    types = dict(candidates.dtypes)

    def best(column: str) -> Column:
        usable = F.col(column).isNotNull()
        if types[column] == "string":
            usable &= ~is_blank(column)
        return F.min(F.when(usable, F.struct("age", "source", F.col(column).alias("value"))))["value"].alias(column)

    return candidates.groupBy("show_id").agg(*[best(c) for c in SNAPSHOT_VALUE_COLUMNS])


def golden_records_job(spark: SparkSession, base: str) -> DataFrame:
    return golden_records(*[read_table(spark, base, t) for t in ("snapshots", "titles", "title_feed")])
