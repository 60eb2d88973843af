import pytest

from duck_tables import canon, duck_for
from marquee.plans import catalog_reports as cr

# Hand-built catalog rows covering the edge cases of the running-time rules:
# (show_id, type, country, release_year, duration).
EDGE_ROWS = [
    ("s1", "Movie", "Spain", "2020", "90 min"),
    ("s2", "Movie", "Spain", "2020", "90 min"),
    ("s3", "Movie", "Spain", "2021", "105 min"),
    ("s4", "Movie", "Spain", "2019", "9 min"),
    ("s5", "TV Show", "Spain", "2021", "1 Season"),
    ("s6", "Movie", "India", "2018", "60 min"),
    ("s7", "Movie", "India", "2018", "120 min"),
    ("s8", "TV Show", "India", "2018", "120 min"),
    ("s9", "Movie", "Spain, India", "2020", "80 min"),
    ("s10", "Movie", "Spain, India", "2020", "80 min"),
    ("s11", "Movie", None, "2020", "70 min"),
    ("s12", "Movie", "Peru", "2017", "1000 min"),
    ("s13", "Movie", "Peru", "2017", "1200 min"),
    ("s14", "Movie", "Peru", "2017", "99 min"),
    ("s15", "Movie", "Cavalieri", "n/a", "50 min"),
    ("s16", "Movie", "Chile", "2016", None),
    ("s17", "Movie", "Chile", "2016", "5 min"),
    ("s18", "Movie", "Kenya", "2015", "45 min"),
    ("s19", "TV Show", "Kenya", "2015", "45 min"),
    ("s20", "TV Show", "Spain", "2022", "2 Seasons"),
    ("s21", "Movie", 'Fiji"', "2014", "88 min"),
    ("s22", None, "Spain", "2013", "3 Seasons"),
    ("s23", None, "Spain", "2013", "3 Seasons"),
]


@pytest.fixture(scope="module")
def edge_titles(spark):
    rows = [(s, t, f"Title {s}", None, None, c, None, y, d, "Dramas", "text", "PG", "f.csv")
            for s, t, c, y, d in EDGE_ROWS]
    schema = ", ".join(f"`{c}` string" for c in [
        "show_id", "type", "title", "director", "cast", "country", "date_added", "release_year",
        "duration", "listed_in", "description", "rating", "source_file"])
    return spark.createDataFrame(rows, schema)


def test_shortest_by_country_golden(edge_titles):
    got = canon(cr.shortest_by_country(edge_titles).collect())
    assert got == canon([("Movie", "India", 60, 1), ("Movie", "Kenya", 45, 1),
                         ("TV Show", "Kenya", 45, 1), ("Movie", "Peru", 99, 1),
                         ("Movie", "Spain", 90, 1)])


def test_repeated_durations_golden(edge_titles):
    got = [tuple(r) for r in cr.repeated_durations(edge_titles).collect()]
    assert canon(got) == canon([("Movie", "Spain", "2020", "90 min", 2),
                                ("Movie", "Spain, India", "2020", "80 min", 2)])


def test_country_share_golden(edge_titles):
    got = [tuple(r) for r in cr.country_share(edge_titles).collect()]
    assert canon(got) == canon([("Movie", "Chile", 12.5), ("Movie", "India", 12.5),
                                ("Movie", "Spain, India", 12.5), ("Movie", "Peru", 18.75),
                                ("Movie", "Spain", 25.0), ("TV Show", "Spain", 50.0)])
    assert [r[2] for r in got] == sorted(r[2] for r in got)


def test_running_avg_range_golden(edge_titles):
    got = canon(cr.running_avg_range(edge_titles).collect())
    assert got == canon([("Movie", "Cavalieri", 50, 50), ("Movie", "Chile", None, None),
                         ("Movie", "India", 100, 60), ("TV Show", "India", 100, 100),
                         ("Movie", "Kenya", 45, 45), ("TV Show", "Kenya", 45, 45),
                         ("Movie", "Peru", 33, 0), ("Movie", "Spain", 97, 90)])


def test_reports_do_not_depend_on_repeats_or_partitioning(spark, edge_titles):
    doubled = edge_titles.unionByName(edge_titles).repartition(7)
    for fn in (cr.shortest_by_country, cr.running_avg_range):
        assert canon(fn(doubled).collect()) == canon(fn(edge_titles).collect())


SQL_REPORTS = sorted(n[:-4].lower() for n in dir(cr) if n.endswith("_SQL") and not n.startswith("_"))


@pytest.mark.parametrize("name", SQL_REPORTS)
def test_report_matches_sql(spark, tables_dir, name):
    titles = spark.read.parquet(f"{tables_dir}/titles.parquet")
    got = getattr(cr, name)(titles).collect()
    want = duck_for(tables_dir).execute(getattr(cr, name.upper() + "_SQL")).fetchall()
    assert canon(got) == canon(want)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm(spark, data_root):
    titles = spark.read.parquet(f"{data_root}/sf0.01/titles.parquet")
    for name in SQL_REPORTS:
        plan = _plan(getattr(cr, name)(titles))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_country_share_scans_once_and_prunes_columns(spark, data_root):
    titles = spark.read.parquet(f"{data_root}/sf0.01/titles.parquet")
    report = cr.country_share(titles)
    report.collect()
    plan = _plan(report).split("Initial Plan")[0]  # what ran: the counts are read again, not the table
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<type:string,country:string>" in plan


def test_top_countries_uses_a_group_limit(spark, data_root):
    titles = spark.read.parquet(f"{data_root}/sf0.01/titles.parquet")
    df = cr.top_countries_per_type(titles)
    df._jdf.queryExecution().optimizedPlan()
    assert "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString()


def test_sql_text_report_matches_dataframe_report(spark, tables_dir, edge_titles):
    titles = spark.read.parquet(f"{tables_dir}/titles.parquet")
    assert canon(cr.running_avg_range_sql(spark, titles).collect()) == canon(
        cr.running_avg_range(titles).collect())
    assert canon(cr.running_avg_range_sql(spark, edge_titles).collect()) == canon(
        cr.running_avg_range(edge_titles).collect())


def test_added_date_accepts_only_real_calendar_dates(spark):
    from pyspark.sql import functions as F

    cases = [("February 30, 2023", None), ("february 28, 2023", "2023-02-28"),
             (" March 4, 2019 ", "2019-03-04"), ("March 04, 2019", "2019-03-04"),
             ("Mar 4, 2019", None), ("March 4,2019", None), ("March 123, 2019", None),
             ("February 29, 2024", "2024-02-29"), ("February 29, 2023", None), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(cr.added_date(F.col("s")).cast("string")).collect()]
    assert got == [w for _, w in cases]


def test_profile_and_monthly_additions_against_brute_force(spark, tables_dir):
    import calendar
    import collections
    import datetime as dt
    import re

    titles = spark.read.parquet(f"{tables_dir}/titles.parquet")
    rows = titles.collect()
    want = {}
    for c in titles.columns:
        values = [r[c] for r in rows]
        want[c] = (len(values), sum(v is None for v in values),
                   sum(v is not None and v.strip() == "" for v in values),
                   len({v for v in values if v is not None}))
    got = {r.column_name: (r.rows, r.nulls, r.blanks, r.distinct_values)
           for r in cr.catalog_profile(titles).collect()}
    assert got == want

    months = {m.lower(): i for i, m in enumerate(calendar.month_name) if m}
    pattern = re.compile(r"([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})")
    counts = collections.Counter()
    for r in rows:
        m = pattern.fullmatch((r.date_added or "").strip())
        if not m or m.group(1).lower() not in months:
            continue
        try:
            day = dt.date(int(m.group(3)), months[m.group(1).lower()], int(m.group(2)))
        except ValueError:
            continue
        counts[(day.replace(day=1), r.type)] += 1
    got = {(r.month, r.type): r.titles for r in cr.shows_added_per_month(titles).collect()}
    assert got == dict(counts)
