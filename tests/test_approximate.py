import collections

import duckdb

from marquee.functions.columns import running_minutes
from marquee.plans import catalog_reports as cr


def _titles(spark, folder):
    return spark.read.parquet(f"{folder}/titles.parquet")


def test_approx_distinct_within_bounds(spark, tables_dir):
    exact = dict(duckdb.sql(
        f"SELECT country, count(DISTINCT show_id) FROM '{tables_dir}/titles.parquet' "
        "WHERE country IS NOT NULL GROUP BY 1").fetchall())
    got = {r.country: r.approx_shows for r in cr.approx_distinct_shows_per_country(
        _titles(spark, tables_dir)).collect()}
    assert got.keys() == exact.keys()
    for c, n in exact.items():
        assert abs(got[c] - n) <= 0.05 * n + 1, c


def test_approx_top_countries_within_bounds(spark, tables_dir):
    counts = dict(duckdb.sql(
        f"SELECT country, count(*) FROM '{tables_dir}/titles.parquet' "
        "WHERE country IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r.country: r.est_titles for r in cr.approx_top_countries(_titles(spark, tables_dir)).collect()}
    for c, k in counts.items():
        if k >= 0.02 * n:
            assert c in got
    for c, est in got.items():
        assert counts[c] >= 0.01 * n
        assert abs(est - counts[c]) <= 0.005 * n


def test_top_countries_of_a_skewed_column(spark):
    # One value holds a third of the rows; many rare values follow.
    rows = [("hot",)] * 3000 + [(f"v{i % 400}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "country string").repartition(6)
    schema_rows = [(None, None, None, None, None, r[0], None, None, "90 min", None, None, None, "f")
                   for r in rows]
    titles = spark.createDataFrame(schema_rows, ", ".join(f"c{i} string" for i in range(13)))
    titles = titles.toDF("show_id", "type", "title", "director", "cast", "country", "date_added",
                         "release_year", "duration", "listed_in", "description", "rating",
                         "source_file")
    got = {r.country: r.est_titles for r in cr.approx_top_countries(titles, support=0.02).collect()}
    assert set(got) == {"hot"}
    assert abs(got["hot"] - 3000) <= 0.005 * len(rows)
    assert df.count() == 9000


def test_approx_quantiles_rank_error(spark, tables_dir):
    titles = _titles(spark, tables_dir)
    kept = (titles.select("country", running_minutes("duration").alias("m"))
            .where("country IS NOT NULL AND m > 0").collect())
    by = collections.defaultdict(list)
    for r in kept:
        by[r.country].append(r.m)
    for r in cr.approx_duration_quantiles(titles).collect():
        values = sorted(by[r.country])
        n = len(values)
        assert r.titles == n
        for v, q in ((r.median_minutes, 0.5), (r.p90_minutes, 0.9)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
