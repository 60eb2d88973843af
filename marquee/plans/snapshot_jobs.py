"""Dated catalog snapshots: normalisation, daily loads and history views.

A snapshot table holds one row per show and run day, keyed on
``(show_id, date_issued)`` and stored as Parquet partitioned by
``date_issued``. A daily load normalises the raw delivery, upserts it into
the partitions of its run day only, and leaves every other day untouched.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.columns import int_in_text, percent_half_up, row_digest, run_date_int
from marquee.operators.upsert import (
    UpsertConflictError,
    ensure_no_conflicts,
    key_counts,
    plan_upsert,
)
from marquee.sinks.partitioned import (
    finish_interrupted_swaps,
    finished_swaps,
    read_partitioned,
    remove_own_folder,
    replace_partitions,
    table_exists,
)
from marquee.session import new_run_dir
from marquee.sources.files import delivery_days, header_mismatches, read_csv
from marquee.sources.tables import SNAPSHOT_COLUMNS, SNAPSHOT_VALUE_COLUMNS, read_table

log = logging.getLogger(__name__)

SNAPSHOT_KEY = ["show_id", "date_issued"]
RUN_DATE = dt.date(2024, 1, 1)


def normalized_columns() -> list[Column]:
    """The snapshot layout of raw catalog rows, without the day."""
    return [F.col("show_id"), F.col("type").alias("media_type"), F.col("title"), F.col("country"),
            int_in_text("release_year").alias("release_year"),
            F.col("duration"), F.col("listed_in"), F.col("description"), F.col("rating")]


def normalize_catalog(titles: DataFrame, run_date: dt.date) -> DataFrame:
    """The ten-column dated snapshot layout of raw catalog rows; every row kept.

    ``release_year`` becomes the integer in its trimmed text or NULL; text
    columns are copied exactly as delivered.
    """
    return titles.select(run_date_int(run_date).alias("date_issued"), *normalized_columns())


NORMALIZE_CATALOG_SQL = """
SELECT 20240101 AS date_issued, show_id, type AS media_type, title, country,
       CASE WHEN regexp_full_match(trim(release_year), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(release_year) AS INTEGER) END AS release_year,
       duration, listed_in, description, rating
FROM titles
"""


def preview(df: DataFrame, rows: int = 20, show: bool = False) -> DataFrame:
    """The first ``rows`` rows of a DataFrame, optionally printed; writes nothing."""
    head = df.limit(rows)
    if show:
        head.show(rows, truncate=False)
    return head


def read_delivery_csv(spark: SparkSession, paths, **options) -> DataFrame:
    """A catalog delivery read as header CSV, every column a string."""
    return spark.read.options(**{"header": True, "inferSchema": False, **options}).csv(paths)


@dataclass
class LoadResult:
    run_date: dt.date
    dry_run: bool
    preview: DataFrame | None = None
    quarantined: DataFrame | None = None
    partitions: list[int] = field(default_factory=list)


def load_snapshot_day(spark: SparkSession, delivery: DataFrame, target_path: str | None,
                      run_date: dt.date, dry_run: bool = False,
                      quarantine_path: str | None = None,
                      day_present: bool | None = None) -> LoadResult:
    """Normalise one day's delivery and upsert it into the snapshot table.

    Only the run day's partition is read and rewritten. With
    ``quarantine_path`` unset, a target key matched by several source rows
    fails the load before anything is written; with it set, those source rows
    are written there with a reason and the rest is merged. ``dry_run``
    returns a preview of the normalised rows and writes nothing (the target
    may then be None). ``day_present`` may pass on what the caller already
    knows about the run day's partition, saving one check.
    """
    source = normalize_catalog(delivery, run_date)
    if dry_run:
        return LoadResult(run_date, True, preview=preview(source))
    if target_path is None:
        raise ValueError("a load that writes needs a target path")

    day = int(run_date.strftime("%Y%m%d"))
    result = LoadResult(run_date, False, partitions=[day])
    finish_interrupted_swaps(spark, target_path)
    current = None
    if day_present is None:
        day_present = _day_present(spark, target_path, run_date)
    if day_present:
        current = read_partitioned(spark, target_path, SNAPSHOT_COLUMNS).where(
            F.col("date_issued") == day)
    if current is None:
        # The run day holds no rows yet: every source row is an insert, no
        # conflict is possible and nothing of the table is read, so the new
        # partition is written straight into the table (it appears at commit).
        (source.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date_issued").parquet(target_path))
        return result
    plan = plan_upsert(current, source, SNAPSHOT_KEY)
    if quarantine_path is None:
        ensure_no_conflicts(plan, SNAPSHOT_KEY)
        replace_partitions(spark, plan.merged, target_path, "date_issued")
        return result
    # One pass over the delivery stages the merged rows and those set aside, in a folder each.
    staged = new_run_dir(spark, "merge-staging")
    plan.decided.write.partitionBy("set_aside", "date_issued").parquet(staged)
    set_aside = (spark.read.schema(plan.decided.schema).parquet(staged).where("set_aside").select(plan.conflicts.columns)
                 .withColumn("reason", F.lit("several_source_rows_for_target_key")))
    (set_aside.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date_issued").parquet(quarantine_path))
    # A clean delivery writes no file, so the schema is given.
    result.quarantined = spark.read.schema(set_aside.schema).parquet(quarantine_path)
    replace_partitions(spark, plan.merged, target_path, "date_issued", staged=f"{staged}/set_aside=false")
    remove_own_folder(staged)
    return result


def _is_date(day: str) -> bool:
    try:
        return bool(dt.datetime.strptime(day, "%Y%m%d"))
    except ValueError:
        return False


def load_landed_days(spark: SparkSession, root: str, target_path: str,
                     quarantine_path: str) -> list[LoadResult]:
    """Load every delivery below ``root``/.../catalog/yyyy/MM/dd into the
    snapshot table, each under the day of its folder, in date order.

    A file without the expected header, or below a folder that is no calendar
    date, is set aside whole and listed, with its header and the reason, in
    ``quarantine_path/files`` before the first load; source rows that share a key the
    target holds go to ``quarantine_path/rows``. A day without a good file
    changes nothing.
    """
    days = delivery_days(spark, root)
    undated = [p for day in days if not _is_date(day) for p in days[day]]
    bad = header_mismatches(spark, root, [p for day in days if _is_date(day) for p in days[day]])
    (bad.withColumn("reason", F.lit("unexpected_header"))
     .unionByName(spark.createDataFrame([(p, None, "impossible_date") for p in undated],
                                        "path string, header string, reason string"))
     .write.mode("overwrite").parquet(f"{quarantine_path}/files"))
    aside = {r.path for r in spark.read.parquet(f"{quarantine_path}/files").select("path").collect()}
    results = []
    for day, paths in days.items():
        good = [f"{root.rstrip('/')}/{p}" for p in paths if p not in aside]
        if good:
            delivery = read_csv(spark, good, multiline=True, enforceSchema=False)
            results.append(load_snapshot_day(spark, delivery, target_path, dt.datetime.strptime(day, "%Y%m%d").date(),
                                             quarantine_path=f"{quarantine_path}/rows"))
    return results


def drop_old_days(spark: SparkSession, target_path: str, run_date: dt.date, keep_days: int) -> DataFrame:
    """Remove snapshot days more than ``keep_days`` calendar days before
    ``run_date``; returns (date_issued, rows) of each day removed.

    Each such partition is overwritten with no rows, so no other day is read
    or written. Rows whose ``date_issued`` spells no calendar date stay. The
    report is written first: a run that stops in between can be repeated and
    then reports what was left.
    """
    finish_interrupted_swaps(spark, target_path)
    table = spark.read.parquet(target_path)
    day = F.try_to_timestamp(F.lpad(F.col("date_issued").cast("string"), 8, "0"), F.lit("yyyyMMdd")).cast("date")
    report = new_run_dir(spark, "dropped-days")
    (table.where(day < F.lit(run_date - dt.timedelta(days=keep_days)))
     .groupBy("date_issued").agg(F.count(F.lit(1)).alias("rows")).write.parquet(report))
    dropped = spark.read.schema("date_issued int, rows long").parquet(report)
    nothing = spark.createDataFrame([], table.drop("date_issued").schema)
    for row in dropped.collect():
        nothing.write.mode("overwrite").parquet(f"{target_path.rstrip('/')}/date_issued={row.date_issued}")
    return dropped


def load_snapshot_day_jdbc(spark: SparkSession, delivery: DataFrame, url: str, target_table: str,
                           run_date: dt.date, options: dict[str, str], connect,
                           schema: str | None = None) -> str:
    """Normalise one day's delivery and upsert it into a database table
    through a per-run staging table and one merge transaction (see
    ``marquee.sinks.jdbc.staged_merge``). ``connect`` returns a DB-API
    connection; credentials travel only in ``options`` and the factory.
    Returns the staging table name used."""
    from marquee.sinks.jdbc import staged_merge

    source = normalize_catalog(delivery, run_date)
    return staged_merge(source, url, target_table, SNAPSHOT_KEY, options, connect, schema=schema)


def upsert_conflicts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Target keys that two or more source rows would update."""
    return key_counts(target, source, SNAPSHOT_KEY).where(
        (F.col("target_rows") >= 1) & (F.col("source_rows") >= 2)
    ).select(*SNAPSHOT_KEY, "source_rows", "target_rows")


UPSERT_CONFLICTS_SQL = """
WITH s AS (SELECT show_id, 20240101 AS date_issued, count(*) AS source_rows FROM titles
           WHERE show_id IS NOT NULL GROUP BY show_id),
t AS (SELECT show_id, date_issued, count(*) AS target_rows FROM snapshots
      WHERE show_id IS NOT NULL GROUP BY show_id, date_issued)
SELECT s.show_id, s.date_issued, s.source_rows, t.target_rows
FROM s JOIN t ON s.show_id = t.show_id AND s.date_issued = t.date_issued
WHERE s.source_rows >= 2
"""


KEYED_UPSERT_SQL = """
WITH s AS (SELECT 20240101 AS date_issued, show_id, type AS media_type, title, country,
                  CASE WHEN regexp_full_match(trim(release_year), '[+-]?[0-9]+')
                       THEN TRY_CAST(trim(release_year) AS INTEGER) END AS release_year,
                  duration, listed_in, description, rating FROM titles),
sc AS (SELECT show_id, date_issued, count(*) AS n FROM s WHERE show_id IS NOT NULL GROUP BY ALL),
tc AS (SELECT show_id, date_issued, count(*) AS n FROM snapshots WHERE show_id IS NOT NULL
       GROUP BY ALL),
kept AS (SELECT t.* FROM snapshots t LEFT JOIN sc USING (show_id, date_issued)
         WHERE t.show_id IS NULL OR sc.n IS NULL OR sc.n >= 2),
ins AS (SELECT s.* FROM s LEFT JOIN tc USING (show_id, date_issued)
        WHERE s.show_id IS NULL OR tc.n IS NULL),
rep AS (SELECT s.* FROM s JOIN sc USING (show_id, date_issued)
        JOIN snapshots t USING (show_id, date_issued) WHERE sc.n = 1)
SELECT * FROM kept UNION ALL SELECT * FROM ins UNION ALL SELECT * FROM rep
"""


@dataclass
class BackfillResult:
    loaded: list[dt.date]
    skipped: list[dt.date]
    stopped_at: dt.date | None = None
    error: str | None = None


def _marker(target_path: str, day: dt.date, stage: str) -> str:
    return f"{target_path.rstrip('/')}/_backfill/{day.strftime('%Y%m%d')}/{stage}"


def _day_present(spark: SparkSession, target_path: str, day: dt.date) -> bool:
    if not table_exists(spark, target_path):
        return False
    stamp = int(day.strftime("%Y%m%d"))
    return spark.read.parquet(target_path).where(F.col("date_issued") == stamp).limit(1).count() > 0


def backfill(spark: SparkSession, delivery: DataFrame, target_path: str,
             run_days: list[dt.date]) -> BackfillResult:
    """Load the same delivery as the snapshot of each run day, in date order.

    Each day leaves two small marker tables: ``started`` (recording whether
    the day's partition existed before the load) and ``done``. A rerun skips
    done days; a day that started on an empty partition and whose partition
    now exists had committed before the stop, so it is marked done without
    loading it twice. The same holds if the table has finished a partition swap
    since the day started. A stopped backfill thus resumes at the first day not yet
    written. A conflict on a day stops the backfill, leaving the table as
    after the previous day.
    """
    result = BackfillResult(loaded=[], skipped=[])
    for day in sorted(run_days):
        if table_exists(spark, _marker(target_path, day, "done")):
            result.skipped.append(day)
            continue
        started = _marker(target_path, day, "started")
        committed = False
        if table_exists(spark, started):
            # Resuming this day: it committed if it began on an empty partition
            # that now holds rows.
            begun = spark.read.parquet(started).first()
            existed = begun.existed
            finish_interrupted_swaps(spark, target_path)
            committed = (finished_swaps(spark, target_path) > begun.swaps
                         or not existed and _day_present(spark, target_path, day))
        else:
            existed = _day_present(spark, target_path, day)
            spark.createDataFrame([(existed, finished_swaps(spark, target_path))],
                                  "existed boolean, swaps long").write.parquet(started)
        if not committed:
            try:
                load_snapshot_day(spark, delivery, target_path, day, day_present=existed)
            except UpsertConflictError as exc:
                log.error("backfill stopped at %s: %s", day, exc)
                result.stopped_at, result.error = day, str(exc)
                break
        spark.createDataFrame([(day.isoformat(),)], "run_day string").write.parquet(
            _marker(target_path, day, "done"))
        result.loaded.append(day)
    return result


# ---------------------------------------------------------------------------
# History views over the snapshot table.

def _non_null_show(snapshots: DataFrame) -> DataFrame:
    return snapshots.where(F.col("show_id").isNotNull())


def snapshot_latest(snapshots: DataFrame) -> DataFrame:
    """Each show's rows from its most recent day (several rows that day all kept).

    The latest day per show comes from a map-side combined aggregation and is
    semi-joined back, so a show with very many rows never forms one window.
    """
    s = _non_null_show(snapshots)
    latest = s.groupBy("show_id").agg(F.max("date_issued").alias("date_issued"))
    return s.join(latest, ["show_id", "date_issued"], "left_semi").select(*SNAPSHOT_COLUMNS)


SNAPSHOT_LATEST_SQL = """
SELECT s.* FROM snapshots s
JOIN (SELECT show_id, max(date_issued) AS d FROM snapshots WHERE show_id IS NOT NULL
      GROUP BY show_id) m ON s.show_id = m.show_id AND s.date_issued = m.d
"""


def snapshot_as_of(snapshots: DataFrame, day: int) -> DataFrame:
    """Each show's rows from its latest day on or before ``day`` (yyyyMMdd)."""
    return snapshot_latest(snapshots.where(F.col("date_issued") <= day))


SNAPSHOT_AS_OF_SQL = """
SELECT s.* FROM snapshots s
JOIN (SELECT show_id, max(date_issued) AS d FROM snapshots
      WHERE show_id IS NOT NULL AND date_issued <= 20231230 GROUP BY show_id) m
  ON s.show_id = m.show_id AND s.date_issued = m.d
"""


def value_set_changes(old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Per show, compare its set of distinct value tuples in two row sets
    (NULL equal to NULL): 'added' when only the new set is non-empty,
    'removed' when only the old one is, 'changed' when both are and differ.

    Grouping on a digest of the tuple treats NULLs as equal and keeps the
    shuffle narrow; per show the sets are equal when both hold the same number
    of tuples and all are shared.
    """
    digest = row_digest(*SNAPSHOT_VALUE_COLUMNS).alias("t")
    tagged = (old_rows.select("show_id", digest, F.lit(1).alias("o"), F.lit(0).alias("n"))
              .unionByName(new_rows.select("show_id", digest, F.lit(0).alias("o"), F.lit(1).alias("n")))
              .where(F.col("show_id").isNotNull()))
    tuples = tagged.groupBy("show_id", "t").agg(F.max("o").alias("in_old"), F.max("n").alias("in_new"))
    per_show = tuples.groupBy("show_id").agg(
        F.sum("in_old").alias("n_old"), F.sum("in_new").alias("n_new"),
        F.sum(F.col("in_old") * F.col("in_new")).alias("n_both"))
    change = (
        F.when((F.col("n_old") == 0) & (F.col("n_new") > 0), F.lit("added"))
        .when((F.col("n_new") == 0) & (F.col("n_old") > 0), F.lit("removed"))
        .when((F.col("n_old") != F.col("n_both")) | (F.col("n_new") != F.col("n_both")),
              F.lit("changed"))
    )
    return per_show.select("show_id", change.alias("change")).where(F.col("change").isNotNull())


def snapshot_day_diff(snapshots: DataFrame, old_day: int, new_day: int) -> DataFrame:
    """Shows added, removed or changed between two snapshot days."""
    return value_set_changes(snapshots.where(F.col("date_issued") == old_day),
                             snapshots.where(F.col("date_issued") == new_day))


def delivery_vs_snapshot(titles: DataFrame, snapshots: DataFrame, run_date: dt.date) -> DataFrame:
    """Before a load: shows the normalised delivery adds, drops or changes
    relative to each show's latest snapshot rows."""
    return value_set_changes(snapshot_latest(snapshots), normalize_catalog(titles, run_date))


DELIVERY_VS_SNAPSHOT_SQL = """
WITH new AS (SELECT DISTINCT show_id, type AS media_type, title, country,
                    CASE WHEN regexp_full_match(trim(release_year), '[+-]?[0-9]+')
                         THEN TRY_CAST(trim(release_year) AS INTEGER) END AS release_year,
                    duration, listed_in, description, rating
             FROM titles WHERE show_id IS NOT NULL),
latest AS (SELECT s.* FROM snapshots s
           JOIN (SELECT show_id, max(date_issued) AS d FROM snapshots WHERE show_id IS NOT NULL
                 GROUP BY show_id) m ON s.show_id = m.show_id AND s.date_issued = m.d),
old AS (SELECT DISTINCT show_id, media_type, title, country, release_year, duration, listed_in,
               description, rating FROM latest),
diff AS (SELECT show_id FROM (SELECT * FROM old EXCEPT SELECT * FROM new)
         UNION SELECT show_id FROM (SELECT * FROM new EXCEPT SELECT * FROM old))
SELECT show_id,
       CASE WHEN show_id NOT IN (SELECT show_id FROM old) THEN 'added'
            WHEN show_id NOT IN (SELECT show_id FROM new) THEN 'removed'
            ELSE 'changed' END AS change
FROM diff
"""


def _shows_with_one_row_per_day(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows of shows that never hold two rows on one day."""
    s = _non_null_show(snapshots)
    doubled = (s.groupBy("show_id", "date_issued").count().where(F.col("count") > 1)
               .select("show_id").distinct())
    return s.join(doubled, "show_id", "left_anti")


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """Per show and day, the columns that changed since the show's previous day.

    Shows with a doubled day are left out, so each window partition holds at
    most one row per calendar day of the show.
    """
    s = _shows_with_one_row_per_day(snapshots)
    w = Window.partitionBy("show_id").orderBy("date_issued")
    prev = s.select(
        "show_id", "date_issued",
        F.lag("date_issued").over(w).alias("prev_date"),
        *[F.col(c) for c in SNAPSHOT_VALUE_COLUMNS],
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in SNAPSHOT_VALUE_COLUMNS],
    ).where(F.col("prev_date").isNotNull())
    changed = F.filter(
        F.array(*[F.when(~_same(F.col(c), F.col(f"_prev_{c}")), F.lit(c))
                  for c in SNAPSHOT_VALUE_COLUMNS]),
        lambda x: x.isNotNull())
    return (prev.select("show_id", "date_issued", "prev_date", changed.alias("changed_columns"))
            .where(F.size("changed_columns") > 0))


def snapshot_scd2(snapshots: DataFrame) -> DataFrame:
    """Versioned history: one row per run of successive days with equal values.

    A gaps-and-islands pass: flag days whose values differ from the previous
    day, number the runs with a running sum, and aggregate each run.
    """
    s = _shows_with_one_row_per_day(snapshots)
    w = Window.partitionBy("show_id").orderBy("date_issued")
    differs = F.lit(False)
    for c in SNAPSHOT_VALUE_COLUMNS:
        differs = differs | ~_same(F.col(c), F.lag(c).over(w))
    flagged = s.withColumn("_new", F.when(F.lag("date_issued").over(w).isNull(), 1)
                           .otherwise(differs.cast("int")))
    runs = flagged.withColumn("_run", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return runs.groupBy("show_id", "_run", *SNAPSHOT_VALUE_COLUMNS).agg(
        F.min("date_issued").alias("valid_from"), F.max("date_issued").alias("valid_to"),
    ).select("show_id", "valid_from", "valid_to", *SNAPSHOT_VALUE_COLUMNS)


def snapshot_day_counts(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy("date_issued", "media_type").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("show_id").alias("shows"))


SNAPSHOT_DAY_COUNTS_SQL = """
SELECT date_issued, media_type, count(*) AS rows, count(DISTINCT show_id) AS shows
FROM snapshots GROUP BY date_issued, media_type
"""


def snapshot_key_audit(snapshots: DataFrame) -> DataFrame:
    """Keys (show_id, date_issued) that are NULL or held by several rows."""
    return (
        snapshots.groupBy("show_id", "date_issued").agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("show_id").isNull() | (F.col("rows") > 1))
        .withColumn("issue", F.when(F.col("show_id").isNull(), F.lit("null_key"))
                    .otherwise(F.lit("duplicate_key")))
    )


SNAPSHOT_KEY_AUDIT_SQL = """
SELECT show_id, date_issued, count(*) AS rows,
       CASE WHEN show_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS issue
FROM snapshots GROUP BY show_id, date_issued
HAVING show_id IS NULL OR count(*) > 1
"""


def catalog_cohorts(snapshots: DataFrame) -> DataFrame:
    """Of the shows first seen on each snapshot day, how many are present on
    each later day of the table, and their percentage.

    A show's days are gathered first, at most one per snapshot day; all that
    follows works on counts per pair of days.
    """
    seen = _non_null_show(snapshots)
    all_days = seen.select(F.collect_set("date_issued")).scalar()
    of_show = seen.groupBy("show_id").agg(F.collect_set("date_issued").alias("days"))
    counts = (of_show.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
              .groupBy("first_day", "day").agg(F.count(F.lit(1)).alias("present")))
    cohorts = counts.groupBy("first_day").agg(F.map_from_entries(F.collect_list(F.struct("day", "present"))).alias("present"))
    return (cohorts.withColumn("shows", F.col("present")[F.col("first_day")])
            .withColumn("date_issued", F.explode(all_days)).where("date_issued >= first_day")
            .withColumn("present", F.coalesce(F.try_element_at("present", F.col("date_issued")), F.lit(0).cast("long")))
            .select("first_day", "date_issued", "shows", "present",
                    percent_half_up("present", "shows").alias("percentage")))


CATALOG_COHORTS_SQL = """
WITH days AS (SELECT DISTINCT show_id, date_issued FROM snapshots WHERE show_id IS NOT NULL),
firsts AS (SELECT show_id, min(date_issued) AS first_day FROM days GROUP BY show_id),
cohorts AS (SELECT first_day, count(*) AS shows FROM firsts GROUP BY first_day),
counts AS (SELECT first_day, date_issued, count(*) AS present FROM days JOIN firsts USING (show_id) GROUP BY ALL),
filled AS (SELECT c.first_day, d.date_issued, c.shows, coalesce(n.present, 0) AS present
           FROM cohorts c JOIN (SELECT DISTINCT date_issued FROM days) d ON d.date_issued >= c.first_day
           LEFT JOIN counts n ON n.first_day = c.first_day AND n.date_issued = d.date_issued)
SELECT first_day, date_issued, shows, present, ((present * 20000 + shows) // (shows * 2)) / 100.0 AS percentage
FROM filled
"""


DRIFT_COLUMNS = ["media_type", "country", "release_year", "duration", "listed_in", "rating"]


def delivery_drift(titles: DataFrame, snapshots: DataFrame, run_date: dt.date,
                   columns: list[str] = DRIFT_COLUMNS) -> DataFrame:
    """Before a load: how differently each column's values are distributed in
    the normalised delivery and in the last snapshot day before it.

    ``drift`` is half the sum of the differences between each value's shares of
    the two, from 0 (alike) to 1 (no value in common). ``unseen`` is the
    fraction of delivered rows with a value that the day lacks. NULL is a value.
    Both are NULL if either side has no rows.

    Rows are counted by value before the shuffle; the differences are exact
    integers until the last division.
    """
    delivery = normalize_catalog(titles, run_date)
    earlier = snapshots.where(F.col("date_issued") < run_date_int(run_date))
    base = snapshots.where(F.col("date_issued") == earlier.select(F.max("date_issued")).scalar())

    def values(rows: DataFrame, new: int) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        return rows.select(F.inline(pairs)).withColumn("new", F.lit(new)).withColumn("old", F.lit(1 - new))

    def size(rows: DataFrame) -> Column:
        return rows.select(F.count(F.lit(1)).cast("decimal(18,0)")).scalar()

    counts = (values(delivery, 1).unionByName(values(base, 0)).groupBy("column_name", "value")
              .agg(F.sum("new").cast("decimal(18,0)").alias("new"), F.sum("old").cast("decimal(18,0)").alias("old"))
              .withColumn("new_rows", size(delivery)).withColumn("old_rows", size(base)))
    difference = F.abs(F.col("new") * F.col("old_rows") - F.col("old") * F.col("new_rows")).cast("decimal(38,0)")
    drift = counts.groupBy("column_name").agg(
        F.sum(difference).cast("double").alias("difference"),
        F.sum(F.when(F.col("old") == 0, F.col("new")).otherwise(0)).cast("double").alias("unseen"),
        F.max("new_rows").cast("double").alias("new_rows"), F.max("old_rows").cast("double").alias("old_rows"))
    both = (F.col("new_rows") > 0) & (F.col("old_rows") > 0)
    every = snapshots.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return every.join(drift, "column_name", "left").select(
        "column_name",
        F.when(both, F.col("difference") / (2 * F.col("new_rows") * F.col("old_rows"))).alias("drift"),
        F.when(both, F.col("unseen") / F.col("new_rows")).alias("unseen"))


SHARES_SQL = """
  SELECT '{c}' AS column_name, coalesce(a.share, 0) AS a, coalesce(b.share, 0) AS b
  FROM (SELECT {c} AS v, count(*) / (SELECT count(*) FROM new) AS share FROM new GROUP BY {c}) a
  FULL JOIN (SELECT {c} AS v, count(*) / (SELECT count(*) FROM old) AS share FROM old GROUP BY {c}) b
    ON a.v IS NOT DISTINCT FROM b.v"""

DELIVERY_DRIFT_SQL = f"""
WITH new AS (SELECT type AS media_type, country,
                    CASE WHEN regexp_full_match(trim(release_year), '[+-]?[0-9]+')
                         THEN TRY_CAST(trim(release_year) AS INTEGER) END AS release_year,
                    duration, listed_in, rating FROM titles),
old AS (SELECT * FROM snapshots
        WHERE date_issued = (SELECT max(date_issued) FROM snapshots WHERE date_issued < 20240101)),
shares AS ({" UNION ALL ".join(SHARES_SQL.format(c=c) for c in DRIFT_COLUMNS)})
SELECT column_name, sum(abs(a - b)) / 2 AS drift, coalesce(sum(a) FILTER (b = 0), 0) AS unseen
FROM shares GROUP BY column_name
"""


# ---------------------------------------------------------------------------
# Runners over a warehouse folder.

def _snapshots(spark, base):
    return read_table(spark, base, "snapshots")


def _titles(spark, base):
    return read_table(spark, base, "titles")


def normalize_catalog_job(spark: SparkSession, base: str) -> DataFrame:
    return normalize_catalog(_titles(spark, base), RUN_DATE)


def snapshot_dry_run_job(spark: SparkSession, base: str) -> DataFrame:
    result = load_snapshot_day(spark, _titles(spark, base), None, RUN_DATE, dry_run=True)
    return result.preview


def keyed_upsert_job(spark: SparkSession, base: str) -> DataFrame:
    """The snapshot table with the normalised day merged in, computed without
    writing; source rows of conflicting keys are left out (see
    ``plan_upsert``)."""
    source = normalize_catalog(_titles(spark, base), RUN_DATE)
    return plan_upsert(_snapshots(spark, base), source, SNAPSHOT_KEY).merged


def upsert_conflicts_job(spark: SparkSession, base: str) -> DataFrame:
    return upsert_conflicts(normalize_catalog(_titles(spark, base), RUN_DATE),
                            _snapshots(spark, base))


def snapshot_latest_job(spark: SparkSession, base: str) -> DataFrame:
    return snapshot_latest(_snapshots(spark, base))


def snapshot_as_of_job(spark: SparkSession, base: str) -> DataFrame:
    return snapshot_as_of(_snapshots(spark, base), 20231230)


def snapshot_day_diff_job(spark: SparkSession, base: str) -> DataFrame:
    return snapshot_day_diff(_snapshots(spark, base), 20231231, 20240101)


def delivery_vs_snapshot_job(spark: SparkSession, base: str) -> DataFrame:
    return delivery_vs_snapshot(_titles(spark, base), _snapshots(spark, base), RUN_DATE)


def snapshot_changes_job(spark: SparkSession, base: str) -> DataFrame:
    return snapshot_changes(_snapshots(spark, base))


def snapshot_scd2_job(spark: SparkSession, base: str) -> DataFrame:
    return snapshot_scd2(_snapshots(spark, base))


def snapshot_day_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return snapshot_day_counts(_snapshots(spark, base))


def snapshot_key_audit_job(spark: SparkSession, base: str) -> DataFrame:
    return snapshot_key_audit(_snapshots(spark, base))


def catalog_cohorts_job(spark: SparkSession, base: str) -> DataFrame:
    return catalog_cohorts(_snapshots(spark, base))


def delivery_drift_job(spark: SparkSession, base: str) -> DataFrame:
    return delivery_drift(_titles(spark, base), _snapshots(spark, base), RUN_DATE)
