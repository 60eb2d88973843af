"""Batch jobs over the change feed (``title_feed``: one row per landed line).

All jobs parse lines with ``marquee.functions.feed`` and aggregate with
map-side combined hash aggregates: the latest record per show is a
``max_by`` over a (updated_at, arrived_at, path, line_no) ordering, so a show
that receives a large share of the records never forms one sorted group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.feed import (
    LATEST_STATE_COLUMNS,
    as_instant,
    epoch_micros,
    is_json_object_line,
    parse_feed_lines,
    payload_columns,
    utc_date,
)
from marquee.plans.snapshot_jobs import snapshot_latest
from marquee.session import new_run_dir
from marquee.sources.tables import SNAPSHOT_COLUMNS, read_table


def _arrival(lines: DataFrame):
    return lines.schema["arrived_at"].dataType


def feed_parse_quarantine(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not valid records, with the first failing reason."""
    return parse_feed_lines(lines).where(F.col("reason").isNotNull()).select(
        "path", "line_no", "value", "reason")


def split_feed(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write invalid lines to ``out_dir/quarantine`` and valid records, with a
    declared schema, to ``out_dir/records``; return the quarantine table."""
    parsed = parse_feed_lines(lines).cache()
    try:
        parsed.where(F.col("reason").isNotNull()).select(
            "path", "line_no", "value", "reason").write.parquet(f"{out_dir}/quarantine")
        parsed.where("valid").select(
            "path", "line_no", "arrived_at", "show_id", "op", "updated_at", *payload_columns()
        ).write.parquet(f"{out_dir}/records")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{out_dir}/quarantine")


def latest_records(lines: DataFrame) -> DataFrame:
    """Each show's latest valid record (deletes included) with its payload."""
    valid = parse_feed_lines(lines).where("valid")
    order = F.struct("updated_at", "arrived_at", "path", "line_no")
    payload = F.struct("op", "updated_at", *payload_columns())
    return (valid.groupBy("show_id").agg(F.max_by(payload, order).alias("r"))
            .select("show_id", "r.*"))


def feed_latest_state(lines: DataFrame) -> DataFrame:
    """Current state per show: its latest record, unless that is a delete."""
    return latest_records(lines).where(F.col("op") == "upsert").select(*LATEST_STATE_COLUMNS)


def feed_dedup(lines: DataFrame) -> DataFrame:
    """One row per distinct valid line text: the first copy to land and the
    number of copies."""
    valid = parse_feed_lines(lines).where("valid")
    first = F.min(F.struct("arrived_at", "path", "line_no"))
    return valid.groupBy("value").agg(
        first.alias("f"), F.first("show_id").alias("show_id"), F.count(F.lit(1)).alias("copies"),
    ).select("f.path", "f.line_no", "show_id", "copies")


def _lag_micros(parsed: DataFrame, arrival_type) -> "F.Column":
    return epoch_micros(F.col("arrived_at"), arrival_type) - F.unix_micros("updated_at")


def feed_late_records(lines: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Valid records that landed more than ``threshold_seconds`` after their
    update time, with the lateness in whole seconds."""
    parsed = parse_feed_lines(lines).where("valid")
    lag = _lag_micros(parsed, _arrival(lines))
    return (parsed.withColumn("_lag", lag).where(F.col("_lag") > threshold_seconds * 1_000_000)
            .select("path", "line_no", "show_id",
                    F.floor(F.col("_lag") / F.lit(1_000_000)).cast("long").alias("lateness_seconds")))


def feed_arrival_lag_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile arrival lag (seconds) per
    arrival day, from mergeable quantile summaries."""
    parsed = parse_feed_lines(lines).where("valid")
    lag = (_lag_micros(parsed, _arrival(lines)) / F.lit(1_000_000.0)).alias("lag")
    day = utc_date(F.col("arrived_at"), _arrival(lines)).alias("arrival_date")
    q = F.percentile_approx("lag", [0.5, 0.95], accuracy)
    return (parsed.select(day, lag).groupBy("arrival_date")
            .agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
            .select("arrival_date", "records", F.col("q")[0].alias("p50_lag"),
                    F.col("q")[1].alias("p95_lag")))


def feed_schema_drift(lines: DataFrame) -> DataFrame:
    """Distinct sorted top-level key sets of JSON-object lines, with line
    counts and first arrival."""
    keys = F.array_sort(F.array_distinct(F.call_function("json_object_keys", F.col("value"))))
    # The whole line must be one JSON object: key listing alone tolerates
    # trailing text.
    return (lines.select(F.when(is_json_object_line(F.col("value")), keys).alias("keys"),
                         "arrived_at")
            .where(F.col("keys").isNotNull())
            .groupBy("keys").agg(F.count(F.lit(1)).alias("lines"),
                                 F.min("arrived_at").alias("first_arrival"))
            .select("keys", "lines", as_instant(F.col("first_arrival"), _arrival(lines))
                    .alias("first_arrival")))


def hourly_counts(records: DataFrame) -> DataFrame:
    """Valid records per update hour (UTC) and operation; works on batch and
    streaming inputs alike."""
    hour = F.timestamp_micros(
        F.floor(F.unix_micros("updated_at") / F.lit(3_600_000_000)) * F.lit(3_600_000_000))
    return records.groupBy(hour.alias("window_start"), "op").agg(
        F.count(F.lit(1)).alias("records"))


# ---------------------------------------------------------------------------
# Runners over a warehouse folder.

def _feed(spark, base):
    return read_table(spark, base, "title_feed")


def feed_parse_quarantine_job(spark: SparkSession, base: str) -> DataFrame:
    return split_feed(spark, _feed(spark, base), new_run_dir(spark, "feed-validation"))


def feed_latest_state_job(spark: SparkSession, base: str) -> DataFrame:
    return feed_latest_state(_feed(spark, base))


def feed_dedup_job(spark: SparkSession, base: str) -> DataFrame:
    return feed_dedup(_feed(spark, base))


def feed_late_records_job(spark: SparkSession, base: str) -> DataFrame:
    return feed_late_records(_feed(spark, base))


def feed_arrival_lag_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    return feed_arrival_lag_quantiles(_feed(spark, base))


def feed_schema_drift_job(spark: SparkSession, base: str) -> DataFrame:
    return feed_schema_drift(_feed(spark, base))


def apply_feed_to_snapshot(snapshots: DataFrame, lines: DataFrame, new_day: int) -> DataFrame:
    """The snapshot of ``new_day`` (yyyyMMdd): each show's latest snapshot
    rows with the change feed applied as of the end of that day (UTC).

    A show whose latest record updated before the cutoff is a delete is
    dropped; an upsert replaces the show's values (genres become the
    comma list in ``listed_in``; the feed carries no description, so the
    snapshot's is kept) and adds shows the snapshot lacks; other shows carry
    over unchanged. Every output row is dated ``new_day``.
    """
    day = F.to_date(F.lit(str(new_day)), "yyyyMMdd")
    cutoff_micros = F.unix_date(F.date_add(day, 1)).cast("long") * F.lit(86_400_000_000)
    base = snapshot_latest(snapshots.where(F.col("date_issued") <= new_day))
    valid = parse_feed_lines(lines).where("valid").where(F.unix_micros("updated_at") < cutoff_micros)
    order = F.struct("updated_at", "arrived_at", "path", "line_no")
    payload = F.struct("op", *payload_columns())
    latest = (valid.groupBy("show_id").agg(F.max_by(payload, order).alias("r"))
              .select("show_id", "r.*"))
    carried = base.join(latest.select("show_id"), "show_id", "left_anti").withColumn(
        "date_issued", F.lit(new_day))
    kept_text = base.groupBy("show_id").agg(F.max("description").alias("description"),
                                            F.max("listed_in").alias("old_listed_in"))
    upserts = (latest.where(F.col("op") == "upsert").join(kept_text, "show_id", "left")
               .select(F.lit(new_day).alias("date_issued"), "show_id",
                       F.col("type").alias("media_type"), "title", "country", "release_year",
                       "duration",
                       F.coalesce(F.when(F.col("genres").isNotNull(), F.concat_ws(", ", "genres")),
                                  F.col("old_listed_in"))
                       .alias("listed_in"),
                       "description", "rating"))
    return carried.select(*SNAPSHOT_COLUMNS).unionByName(upserts.select(*SNAPSHOT_COLUMNS))


def write_feed_snapshot_day(spark: SparkSession, snapshots: DataFrame, lines: DataFrame,
                            new_day: int, target_path: str) -> None:
    """Build ``new_day`` with ``apply_feed_to_snapshot`` and make it that
    day's partition of the snapshot table at ``target_path`` (staged, then
    swapped in; other days untouched)."""
    from marquee.sinks.partitioned import replace_partitions

    replace_partitions(spark, apply_feed_to_snapshot(snapshots, lines, new_day), target_path,
                       "date_issued")


def feed_apply_to_snapshot_job(spark: SparkSession, base: str) -> DataFrame:
    return apply_feed_to_snapshot(read_table(spark, base, "snapshots"), _feed(spark, base), 20240102)
