"""Reports over the raw catalog delivery (the ``titles`` table).

Each report is a function from the raw catalog DataFrame to a result
DataFrame, plus a ``*_job(spark, base)`` runner that reads the table from a
warehouse folder. The reports filter differently on purpose, so they share
column expressions but no cleaning step.

Scale notes, common to all reports: every grouping is an ordinary hash
aggregate, so Spark combines map-side before the shuffle and a country that
holds a large share of the rows costs one partial row per map task, not a hot
reducer. Windows only run over already-aggregated rows (distinct running
times per country, or one row per country per type), whose number is bounded
by the distinct values, not by the catalog size.

Where a report's result can be stated in plain SQL, the module carries that
statement as a ``*_SQL`` constant (DuckDB dialect over a ``titles`` view);
tests compare the Spark result with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.columns import (
    canonical_type,
    int_in_text,
    is_blank,
    percent_half_up,
    reads_as_int,
    row_digest,
    running_minutes,
    split_list,
    strip_whitespace,
)
from marquee.sources.tables import read_table


def _titles(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "titles")


def _no_list_or_quote(country):
    return ~country.contains(",") & ~country.contains('"')


# ---------------------------------------------------------------------------
# SQL building blocks for the DuckDB statements below.

def _sql_int_in(text: str) -> str:
    t = f"trim({text})"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)"


def _sql_minutes(col: str) -> str:
    return (
        f"(CASE WHEN length({col}) = 7 THEN {_sql_int_in(f'substr({col}, 1, 4)')} "
        f"WHEN length({col}) < 7 THEN {_sql_int_in(f'substr({col}, 1, 3)')} ELSE 0 END)"
    )


def _sql_percent(part: str, whole: str) -> str:
    return f"(CAST(({part} * 20000 + {whole}) // (2 * {whole}) AS DOUBLE) / 100)"


_SQL_FILTERED_COUNTRY = (
    "country IS NOT NULL AND NOT contains(country, ',') AND NOT contains(country, '\"') "
    "AND NOT contains(country, 'Cavalieri')"
)


# ---------------------------------------------------------------------------
# Running time reports.

def _positive_minutes_by_country(titles: DataFrame) -> DataFrame:
    """(type, country, minutes) rows with a positive running time and a single,
    clean country name (no list, no stray quote, no known shifted-field text)."""
    c = F.col("country")
    return (
        titles.select("type", "country", running_minutes("duration").alias("minutes"))
        .where((F.col("minutes") > 0) & c.isNotNull() & _no_list_or_quote(c)
               & ~c.contains("Cavalieri"))
    )


def shortest_by_country(titles: DataFrame) -> DataFrame:
    """Per country, the shortest positive running time and the types that have it.

    Aggregates to one row per (country, type) before the per-country window,
    so the window never sees more rows than there are types in a country.
    """
    per_type = _positive_minutes_by_country(titles).groupBy("country", "type").agg(
        F.min("minutes").alias("duration"))
    low = F.min("duration").over(Window.partitionBy("country"))
    return (
        per_type.withColumn("low", low).where(F.col("duration") == F.col("low"))
        .select("type", "country", "duration", F.lit(1).alias("duration_dr"))
    )


SHORTEST_BY_COUNTRY_SQL = f"""
WITH k AS (SELECT type, country, {_sql_minutes('duration')} AS minutes FROM titles),
f AS (SELECT * FROM k WHERE minutes > 0 AND {_SQL_FILTERED_COUNTRY}),
lo AS (SELECT country, min(minutes) AS low FROM f GROUP BY country)
SELECT DISTINCT f.type, f.country, f.minutes AS duration, 1 AS duration_dr
FROM f JOIN lo ON f.country = lo.country AND f.minutes = lo.low
"""


def longest_by_country(titles: DataFrame) -> DataFrame:
    """Per country, the longest positive running time and the types that have it."""
    per_type = _positive_minutes_by_country(titles).groupBy("country", "type").agg(
        F.max("minutes").alias("duration"))
    high = F.max("duration").over(Window.partitionBy("country"))
    return (
        per_type.withColumn("high", high).where(F.col("duration") == F.col("high"))
        .select("type", "country", "duration")
    )


LONGEST_BY_COUNTRY_SQL = f"""
WITH k AS (SELECT type, country, {_sql_minutes('duration')} AS minutes FROM titles),
f AS (SELECT * FROM k WHERE minutes > 0 AND {_SQL_FILTERED_COUNTRY}),
hi AS (SELECT country, max(minutes) AS high FROM f GROUP BY country)
SELECT DISTINCT f.type, f.country, f.minutes AS duration
FROM f JOIN hi ON f.country = hi.country AND f.minutes = hi.high
"""


def duration_rank_per_country(titles: DataFrame) -> DataFrame:
    """Dense rank of each distinct positive running time within its country,
    shared across types. The rank window runs over distinct values only."""
    distinct = _positive_minutes_by_country(titles).select(
        "type", "country", F.col("minutes").alias("duration")).distinct()
    rank = F.dense_rank().over(Window.partitionBy("country").orderBy("duration"))
    return distinct.select("type", "country", "duration", rank.alias("duration_dr"))


DURATION_RANK_PER_COUNTRY_SQL = f"""
WITH k AS (SELECT type, country, {_sql_minutes('duration')} AS minutes FROM titles),
f AS (SELECT DISTINCT type, country, minutes AS duration FROM k
      WHERE minutes > 0 AND {_SQL_FILTERED_COUNTRY})
SELECT type, country, duration,
       CAST(dense_rank() OVER (PARTITION BY country ORDER BY duration) AS INTEGER) AS duration_dr
FROM f
"""


def repeated_durations(titles: DataFrame) -> DataFrame:
    """(type, country, release_year, duration) combinations seen more than
    once among rows whose running time is given in minutes; most frequent first."""
    keys = ["type", "country", "release_year", "duration"]
    return (
        titles.where(F.col("country").isNotNull() & F.col("duration").contains("min"))
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("total"))
        .where(F.col("total") > 1)
        .orderBy(F.col("total").desc(), *[F.col(k).asc_nulls_first() for k in keys])
    )


REPEATED_DURATIONS_SQL = """
SELECT type, country, release_year, duration, count(*) AS total
FROM titles WHERE country IS NOT NULL AND contains(duration, 'min')
GROUP BY type, country, release_year, duration HAVING count(*) > 1
ORDER BY total DESC
"""


def country_share(titles: DataFrame) -> DataFrame:
    """Each country's percentage of a type's rows, countries with one row left
    out after the type total is taken; smallest share first.

    The totals sum the (type, country) counts, a few partial sums a task, and
    join them again, so no task holds all countries of a type.
    """
    counts = (
        titles.where(F.col("country").isNotNull() & F.col("type").isNotNull())
        .groupBy("type", "country").agg(F.count(F.lit(1)).alias("n"))
    )
    totals = counts.groupBy("type").agg(F.sum("n").alias("whole"))
    return (
        counts.where(F.col("n") > 1).join(totals, "type")
        .select("type", "country", percent_half_up("n", "whole").alias("percentage"))
        .orderBy("percentage", "type", "country")
    )


COUNTRY_SHARE_SQL = f"""
WITH c AS (SELECT type, country, count(*) AS n FROM titles
           WHERE country IS NOT NULL AND type IS NOT NULL GROUP BY type, country),
w AS (SELECT type, sum(n) AS whole FROM c GROUP BY type)
SELECT c.type, c.country, {_sql_percent('c.n', 'w.whole')} AS percentage
FROM c JOIN w ON c.type = w.type WHERE c.n > 1 ORDER BY percentage
"""


def _distinct_minute_texts(titles: DataFrame) -> DataFrame:
    """Distinct (type, country, duration text) triples with a 'min' running
    time and a single clean country, with their minutes."""
    c = F.col("country")
    return (
        titles.where(c.isNotNull() & F.col("duration").contains("min"))
        .select("type", "country", "duration").distinct()
        .where(_no_list_or_quote(c))
        .withColumn("minutes", running_minutes("duration"))
    )


def running_avg_rows(titles: DataFrame) -> DataFrame:
    """Cumulative mean running time at each distinct running-time text.

    The mean at a row covers every distinct text of the same country (any
    type) whose minutes are at most its own: a RANGE frame, so tied minute
    values share one mean. NULL minutes are left out of every mean, and a row
    whose own minutes are NULL has a NULL mean.
    """
    w = (Window.partitionBy("country").orderBy(F.col("minutes").asc_nulls_first())
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    avg = F.when(F.col("minutes").isNotNull(), F.avg("minutes").over(w))
    return _distinct_minute_texts(titles).select(
        "type", "country", "duration", "minutes", avg.alias("avg_duration"))


RUNNING_AVG_ROWS_SQL = f"""
WITH d AS (SELECT DISTINCT type, country, duration FROM titles
           WHERE country IS NOT NULL AND contains(duration, 'min')
             AND NOT contains(country, ',') AND NOT contains(country, '"')),
m AS (SELECT type, country, duration, {_sql_minutes('duration')} AS minutes FROM d)
SELECT a.type, a.country, a.duration, a.minutes,
       CASE WHEN a.minutes IS NOT NULL THEN
         (SELECT avg(b.minutes) FROM m b WHERE b.country = a.country AND b.minutes <= a.minutes)
       END AS avg_duration
FROM m a
"""


def running_avg_range(titles: DataFrame) -> DataFrame:
    """Highest and lowest truncated cumulative mean running time per
    (type, country); see ``running_avg_rows`` for the mean."""
    rows = running_avg_rows(titles).withColumn(
        "avg_int", F.col("avg_duration").cast("int"))
    return rows.groupBy("type", "country").agg(
        F.max("avg_int").alias("max_avg_duration"),
        F.min("avg_int").alias("min_avg_duration"),
    )


RUNNING_AVG_RANGE_SQL = f"""
WITH d AS (SELECT DISTINCT type, country, duration FROM titles
           WHERE country IS NOT NULL AND contains(duration, 'min')
             AND NOT contains(country, ',') AND NOT contains(country, '"')),
m AS (SELECT type, country, duration, {_sql_minutes('duration')} AS minutes FROM d),
a AS (SELECT x.type, x.country,
        CASE WHEN x.minutes IS NOT NULL THEN
          (SELECT avg(y.minutes) FROM m y WHERE y.country = x.country AND y.minutes <= x.minutes)
        END AS mean
      FROM m x)
SELECT type, country,
       max(CAST(trunc(mean) AS INTEGER)) AS max_avg_duration,
       min(CAST(trunc(mean) AS INTEGER)) AS min_avg_duration
FROM a GROUP BY type, country
"""


def duration_stats_by_country(titles: DataFrame) -> DataFrame:
    """Count, min, max and mean of positive running times per country
    (country lists count as one value)."""
    return (
        titles.select("country", running_minutes("duration").alias("minutes"))
        .where(F.col("country").isNotNull() & (F.col("minutes") > 0))
        .groupBy("country").agg(
            F.count(F.lit(1)).alias("titles"),
            F.min("minutes").alias("min_minutes"),
            F.max("minutes").alias("max_minutes"),
            F.avg("minutes").alias("mean_minutes"),
        )
    )


DURATION_STATS_BY_COUNTRY_SQL = f"""
WITH k AS (SELECT country, {_sql_minutes('duration')} AS minutes FROM titles)
SELECT country, count(*) AS titles, min(minutes) AS min_minutes, max(minutes) AS max_minutes,
       avg(minutes) AS mean_minutes
FROM k WHERE country IS NOT NULL AND minutes > 0 GROUP BY country
"""


def duration_minutes(titles: DataFrame) -> DataFrame:
    """Every distinct running-time text with its minutes and row count."""
    return (
        titles.groupBy("duration").agg(F.count(F.lit(1)).alias("rows"))
        .select("duration", running_minutes("duration").alias("minutes"), "rows")
    )


DURATION_MINUTES_SQL = f"""
SELECT duration, {_sql_minutes('duration')} AS minutes, count(*) AS rows
FROM titles GROUP BY duration
"""


# ---------------------------------------------------------------------------
# Counting reports.

def titles_per_country_type(titles: DataFrame) -> DataFrame:
    return titles.groupBy("type", "country").agg(F.count(F.lit(1)).alias("titles"))


TITLES_PER_COUNTRY_TYPE_SQL = """
SELECT type, country, count(*) AS titles FROM titles GROUP BY type, country
"""


def top_countries_per_type(titles: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` countries with the most rows per type, boundary ties kept.

    The rank filter sits directly on the window, so Spark plans a
    WindowGroupLimit that keeps only the leading rows per type in each task.
    """
    counts = (
        titles.where(F.col("type").isNotNull() & F.col("country").isNotNull())
        .groupBy("type", "country").agg(F.count(F.lit(1)).alias("titles"))
    )
    rank = F.rank().over(Window.partitionBy("type").orderBy(F.col("titles").desc()))
    return counts.withColumn("rank", rank).where(F.col("rank") <= top)


TOP_COUNTRIES_PER_TYPE_SQL = """
WITH c AS (SELECT type, country, count(*) AS titles FROM titles
           WHERE type IS NOT NULL AND country IS NOT NULL GROUP BY type, country),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY type ORDER BY titles DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 10
"""


def year_type_trend(titles: DataFrame) -> DataFrame:
    """Rows per (type, release year) and the running total over the type's years."""
    counts = (
        titles.where(F.col("type").isNotNull() & reads_as_int("release_year"))
        .groupBy("type", int_in_text("release_year").alias("release_year"))
        .agg(F.count(F.lit(1)).alias("titles"))
    )
    w = (Window.partitionBy("type").orderBy("release_year")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.withColumn("cumulative", F.sum("titles").over(w))


YEAR_TYPE_TREND_SQL = f"""
WITH c AS (SELECT type, {_sql_int_in('release_year')} AS release_year, count(*) AS titles
           FROM titles WHERE type IS NOT NULL AND {_sql_int_in('release_year')} IS NOT NULL
           GROUP BY ALL)
SELECT type, release_year, titles,
       CAST(sum(titles) OVER (PARTITION BY type ORDER BY release_year) AS BIGINT) AS cumulative
FROM c
"""


def rating_mix_per_type(titles: DataFrame) -> DataFrame:
    counts = (
        titles.where(F.col("type").isNotNull())
        .groupBy("type", "rating").agg(F.count(F.lit(1)).alias("titles"))
    )
    whole = F.sum("titles").over(Window.partitionBy("type"))
    return counts.select("type", "rating", "titles",
                         percent_half_up(F.col("titles"), whole).alias("percentage"))


RATING_MIX_PER_TYPE_SQL = f"""
WITH c AS (SELECT type, rating, count(*) AS titles FROM titles WHERE type IS NOT NULL
           GROUP BY type, rating),
w AS (SELECT type, sum(titles) AS whole FROM c GROUP BY type)
SELECT c.type, c.rating, c.titles, {_sql_percent('c.titles', 'w.whole')} AS percentage
FROM c JOIN w ON c.type = w.type
"""


# English month names, in calendar order, as written in the date-added field.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]


def added_date(c) -> "F.Column":
    """Parse 'Month D, YYYY' text (month name in any case, surrounding white
    space ignored) to a date; text that is not a real calendar date is NULL."""
    text = strip_whitespace(c)
    pattern = r"^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})\z"
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]),
                             F.lower(F.regexp_extract(text, pattern, 1)))
    day = F.regexp_extract(text, pattern, 2)
    year = F.regexp_extract(text, pattern, 3)
    iso = F.concat_ws("-", year, month.cast("string"), day)
    return F.when(text.rlike(pattern) & (month > 0), F.try_to_date(iso, "yyyy-M-d"))


def shows_added_per_month(titles: DataFrame) -> DataFrame:
    added = added_date(F.col("date_added"))
    return (
        titles.select(F.trunc(added, "month").alias("month"), "type")
        .where(F.col("month").isNotNull())
        .groupBy("month", "type").agg(F.count(F.lit(1)).alias("titles"))
    )


def country_list_split(titles: DataFrame) -> DataFrame:
    """Rows per single country once country lists are split; a row counts once
    per distinct country it names."""
    return (
        titles.where(F.col("country").isNotNull())
        .select(F.explode(split_list("country")).alias("country"))
        .groupBy("country").agg(F.count(F.lit(1)).alias("titles"))
    )


_SQL_PIECES = (
    "list_distinct(list_filter(list_transform(string_split({c}, ','), "
    "lambda p: regexp_replace(p, '^\\s+|\\s+$', '', 'g')), lambda p: p <> ''))"
)

COUNTRY_LIST_SPLIT_SQL = f"""
WITH p AS (SELECT unnest({_SQL_PIECES.format(c='country')}) AS country FROM titles
           WHERE country IS NOT NULL)
SELECT country, count(*) AS titles FROM p GROUP BY country
"""


def country_cooccurrence(titles: DataFrame) -> DataFrame:
    """Pairs of countries named together on one row, counted once per row.

    Pairs come from the row's own (short) country list with array functions,
    so no join or shuffle is needed before the final count.
    """
    pieces = F.array_sort(split_list("country"))
    pairs = F.flatten(F.transform(
        pieces,
        lambda a, i: F.transform(F.slice(pieces, i + 2, F.size(pieces)),
                                 lambda b: F.struct(a.alias("country_a"), b.alias("country_b"))),
    ))
    return (
        titles.where(F.col("country").isNotNull())
        .select(F.explode(pairs).alias("p")).select("p.*")
        .groupBy("country_a", "country_b").agg(F.count(F.lit(1)).alias("titles"))
    )


COUNTRY_COOCCURRENCE_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, unnest({_SQL_PIECES.format(c='country')}) AS c
           FROM titles WHERE country IS NOT NULL)
SELECT a.c AS country_a, b.c AS country_b, count(*) AS titles
FROM r a JOIN r b ON a.rid = b.rid AND a.c < b.c GROUP BY a.c, b.c
"""


def genre_counts(titles: DataFrame) -> DataFrame:
    return (
        titles.select("type", F.explode(split_list("listed_in")).alias("genre"))
        .groupBy("type", "genre").agg(F.count(F.lit(1)).alias("titles"))
    )


GENRE_COUNTS_SQL = f"""
WITH p AS (SELECT type, unnest({_SQL_PIECES.format(c='listed_in')}) AS genre FROM titles
           WHERE listed_in IS NOT NULL)
SELECT type, genre, count(*) AS titles FROM p GROUP BY type, genre
"""


def source_file_counts(titles: DataFrame) -> DataFrame:
    """Rows and distinct shows per delivered file. The distinct count is
    planned as an aggregate on (file, show) first, which spreads a large
    file over many reducers."""
    return titles.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("show_id").alias("shows"))


SOURCE_FILE_COUNTS_SQL = """
SELECT source_file, count(*) AS rows, count(DISTINCT show_id) AS shows
FROM titles GROUP BY source_file
"""


# ---------------------------------------------------------------------------
# Data-quality reports on the raw delivery.

def catalog_dedup(titles: DataFrame) -> DataFrame:
    """Exact repeated rows removed (all thirteen columns, NULL equal to NULL)."""
    return titles.distinct()


CATALOG_DEDUP_SQL = "SELECT DISTINCT * FROM titles"


def catalog_profile(titles: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, blank values and distinct non-NULL values.

    The table is unpivoted to (column_name, value) once, so one scan and one
    aggregation profile every column. Values longer than 32 characters are
    counted by their SHA-256 digests (64 hex characters, so they never equal
    a shorter raw value), so the shuffle carries no long texts such as
    descriptions while short values are not hashed at all.
    """
    cols = titles.columns
    long = titles.unpivot([], cols, "column_name", "value")
    v = F.col("value")
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("nulls"),
        F.count_if(is_blank(v)).alias("blanks"),
        F.countDistinct(F.when(F.length(v) > 32, F.sha2(v, 256)).otherwise(v))
        .alias("distinct_values"),
    )


def catalog_show_revisions(titles: DataFrame) -> DataFrame:
    """Shows delivered with two or more different contents.

    Two aggregations instead of a distinct count over many columns: the first
    collapses identical versions (NULL equal to NULL), the second counts them.
    A version is identified by a digest of its values, so the shuffle carries
    32 bytes per row instead of the long text columns.
    """
    value_cols = [c for c in titles.columns if c not in ("source_file", "show_id")]
    versions = titles.groupBy("show_id", row_digest(*value_cols).alias("version")).agg(
        F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("show_id").agg(
            F.count(F.lit(1)).alias("versions"), F.sum("n").alias("rows"))
        .where(F.col("versions") >= 2)
    )


CATALOG_SHOW_REVISIONS_SQL = """
WITH v AS (SELECT show_id, type, title, director, "cast", country, date_added, release_year,
                  duration, listed_in, description, rating, count(*) AS n
           FROM titles GROUP BY ALL)
SELECT show_id, count(*) AS versions, CAST(sum(n) AS BIGINT) AS rows
FROM v GROUP BY show_id HAVING count(*) >= 2
"""


def release_year_issues(titles: DataFrame) -> DataFrame:
    return (
        titles.where(~reads_as_int("release_year"))
        .groupBy("release_year").agg(F.count(F.lit(1)).alias("rows"))
    )


RELEASE_YEAR_ISSUES_SQL = f"""
SELECT release_year, count(*) AS rows FROM titles
WHERE {_sql_int_in('release_year')} IS NULL GROUP BY release_year
"""


def type_variants(titles: DataFrame) -> DataFrame:
    return (
        titles.groupBy("type").agg(F.count(F.lit(1)).alias("rows"))
        .select("type", "rows", canonical_type("type").alias("canonical"))
    )


TYPE_VARIANTS_SQL = """
SELECT type, count(*) AS rows,
       CASE lower(regexp_replace(type, '^\\s+|\\s+$', '', 'g'))
            WHEN 'movie' THEN 'Movie' WHEN 'tv show' THEN 'TV Show' END AS canonical
FROM titles GROUP BY type
"""


# ---------------------------------------------------------------------------
# Approximate reports for very large catalogs.

def approx_distinct_shows_per_country(titles: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct shows per country; one partial
    sketch per task and country, merged after the shuffle."""
    return (
        titles.where(F.col("country").isNotNull())
        .groupBy("country").agg(F.approx_count_distinct("show_id", rsd).alias("approx_shows"))
    )


def approx_duration_quantiles(titles: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of positive running times per
    country (Greenwald-Khanna summaries, rank error about 1 / accuracy)."""
    kept = (
        titles.select("country", running_minutes("duration").alias("minutes"))
        .where(F.col("country").isNotNull() & (F.col("minutes") > 0))
    )
    q = F.percentile_approx("minutes", [0.5, 0.9], accuracy)
    return kept.groupBy("country").agg(F.count(F.lit(1)).alias("titles"), q.alias("q")).select(
        "country", "titles",
        F.col("q")[0].cast("int").alias("median_minutes"),
        F.col("q")[1].cast("int").alias("p90_minutes"),
    )


def approx_top_countries(titles: DataFrame, support: float = 0.015) -> DataFrame:
    """Heavy-hitter countries from one pass with a bounded-memory summary.

    Spark's frequent-items sketch tracks 10,000 countries and returns the 100
    most frequent, so every country above ``support`` of the rows is there
    with a count that is off by a small share of a thousandth of them.
    """
    known = titles.where(F.col("country").isNotNull())
    found = known.agg(F.count("*").alias("n"), F.expr("approx_top_k(country, 100, 10000)").alias("top"))
    return (found.select("n", F.inline("top")).where(F.col("count") >= F.col("n") * support)
            .select(F.col("item").alias("country"), F.col("count").cast("long").alias("est_titles")))


# ---------------------------------------------------------------------------
# Runners over a warehouse folder.

def shortest_by_country_job(spark: SparkSession, base: str) -> DataFrame:
    return shortest_by_country(_titles(spark, base))


def longest_by_country_job(spark: SparkSession, base: str) -> DataFrame:
    return longest_by_country(_titles(spark, base))


def duration_rank_per_country_job(spark: SparkSession, base: str) -> DataFrame:
    return duration_rank_per_country(_titles(spark, base))


def repeated_durations_job(spark: SparkSession, base: str) -> DataFrame:
    return repeated_durations(_titles(spark, base))


def country_share_job(spark: SparkSession, base: str) -> DataFrame:
    return country_share(_titles(spark, base))


def running_avg_rows_job(spark: SparkSession, base: str) -> DataFrame:
    return running_avg_rows(_titles(spark, base))


def running_avg_range_job(spark: SparkSession, base: str) -> DataFrame:
    return running_avg_range(_titles(spark, base))


def duration_stats_by_country_job(spark: SparkSession, base: str) -> DataFrame:
    return duration_stats_by_country(_titles(spark, base))


def duration_minutes_job(spark: SparkSession, base: str) -> DataFrame:
    return duration_minutes(_titles(spark, base))


def titles_per_country_type_job(spark: SparkSession, base: str) -> DataFrame:
    return titles_per_country_type(_titles(spark, base))


def top_countries_per_type_job(spark: SparkSession, base: str) -> DataFrame:
    return top_countries_per_type(_titles(spark, base))


def year_type_trend_job(spark: SparkSession, base: str) -> DataFrame:
    return year_type_trend(_titles(spark, base))


def rating_mix_per_type_job(spark: SparkSession, base: str) -> DataFrame:
    return rating_mix_per_type(_titles(spark, base))


def shows_added_per_month_job(spark: SparkSession, base: str) -> DataFrame:
    return shows_added_per_month(_titles(spark, base))


def country_list_split_job(spark: SparkSession, base: str) -> DataFrame:
    return country_list_split(_titles(spark, base))


def country_cooccurrence_job(spark: SparkSession, base: str) -> DataFrame:
    return country_cooccurrence(_titles(spark, base))


def genre_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return genre_counts(_titles(spark, base))


def source_file_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return source_file_counts(_titles(spark, base))


def catalog_dedup_job(spark: SparkSession, base: str) -> DataFrame:
    return catalog_dedup(_titles(spark, base))


def catalog_profile_job(spark: SparkSession, base: str) -> DataFrame:
    return catalog_profile(_titles(spark, base))


def catalog_show_revisions_job(spark: SparkSession, base: str) -> DataFrame:
    return catalog_show_revisions(_titles(spark, base))


def release_year_issues_job(spark: SparkSession, base: str) -> DataFrame:
    return release_year_issues(_titles(spark, base))


def type_variants_job(spark: SparkSession, base: str) -> DataFrame:
    return type_variants(_titles(spark, base))


def approx_distinct_shows_per_country_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_distinct_shows_per_country(_titles(spark, base))


def approx_duration_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_duration_quantiles(_titles(spark, base))


def approx_top_countries_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_top_countries(_titles(spark, base))


# ---------------------------------------------------------------------------
# The cumulative-mean report written in Spark SQL, for teams
# that keep their reports as SQL text. Same result as running_avg_range.

SPARK_SQL_RUNNING_AVG_RANGE = """
WITH triples AS (
  SELECT DISTINCT type, country, duration FROM {titles}
  WHERE country IS NOT NULL AND duration LIKE '%min%'),
minutes AS (
  SELECT type, country, duration,
         CASE WHEN length(duration) = 7 THEN
                CASE WHEN trim(substring(duration, 1, 4)) RLIKE '^[+-]?[0-9]+\\\\z'
                     THEN try_cast(trim(substring(duration, 1, 4)) AS INT) END
              WHEN length(duration) < 7 THEN
                CASE WHEN trim(substring(duration, 1, 3)) RLIKE '^[+-]?[0-9]+\\\\z'
                     THEN try_cast(trim(substring(duration, 1, 3)) AS INT) END
              ELSE 0 END AS minutes
  FROM triples
  WHERE country NOT LIKE '%,%' AND country NOT LIKE '%"%'),
means AS (
  SELECT type, country,
         CASE WHEN minutes IS NOT NULL THEN
           CAST(avg(minutes) OVER (PARTITION BY country ORDER BY minutes ASC NULLS FIRST
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INT)
         END AS mean
  FROM minutes)
SELECT type, country, max(mean) AS max_avg_duration, min(mean) AS min_avg_duration
FROM means GROUP BY type, country
"""


def running_avg_range_sql(spark: SparkSession, titles: DataFrame) -> DataFrame:
    """``running_avg_range`` as Spark SQL text. The table is a parameter of the
    statement, so reports on several catalogs can run side by side in a session."""
    return spark.sql(SPARK_SQL_RUNNING_AVG_RANGE, titles=titles)


def running_avg_range_sql_job(spark: SparkSession, base: str) -> DataFrame:
    return running_avg_range_sql(spark, _titles(spark, base))
