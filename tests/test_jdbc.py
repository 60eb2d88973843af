"""JDBC sink logic without a database: statements and transaction control are
checked against a recording stand-in for a DB-API connection."""

import pytest

from marquee.sinks import jdbc


def test_merge_statement_quotes_and_matches_on_all_keys():
    sql = jdbc.merge_statement("cat.snapshots", "stg_snapshots_1", ["show_id", "date_issued"],
                               ["date_issued", "show_id", "title"])
    assert sql == (
        'MERGE INTO "cat"."snapshots" AS t USING "stg_snapshots_1" AS s '
        'ON t."show_id" = s."show_id" AND t."date_issued" = s."date_issued" '
        'WHEN MATCHED THEN UPDATE SET "title" = s."title" '
        'WHEN NOT MATCHED THEN INSERT ("date_issued", "show_id", "title") '
        'VALUES (s."date_issued", s."show_id", s."title")')


def test_staging_names_are_unique_per_run():
    a, b = jdbc.staging_name("cat.snapshots"), jdbc.staging_name("cat.snapshots")
    assert a != b and a.startswith("stg_snapshots_")


class _Recorder:
    """Stands in for a DB-API connection and records what is sent."""

    def __init__(self, fail_on: str | None = None):
        self.log: list[str] = []
        self.fail_on = fail_on

    def cursor(self):
        return self

    def execute(self, sql):
        self.log.append(sql.split()[0])
        if self.fail_on and sql.startswith(self.fail_on):
            raise RuntimeError("statement failed")

    def commit(self):
        self.log.append("COMMIT")

    def rollback(self):
        self.log.append("ROLLBACK")

    def close(self):
        self.log.append("CLOSE")


@pytest.fixture()
def no_bulk_write(monkeypatch):
    monkeypatch.setattr(jdbc, "create_staging", lambda df, url, base, options, schema=None,
                        run_id=None: "stg_t_1")


class _Frame:
    columns = ["show_id", "date_issued", "title"]


def test_staged_merge_commits_merge_analyze_and_drop_together(no_bulk_write):
    rec = _Recorder()
    jdbc.staged_merge(_Frame(), "jdbc:x", "t", ["show_id", "date_issued"], {}, lambda: rec)
    assert rec.log == ["MERGE", "ANALYZE", "DROP", "COMMIT", "CLOSE"]


def test_staged_merge_rolls_back_drops_staging_and_raises(no_bulk_write):
    rec = _Recorder(fail_on="MERGE")
    with pytest.raises(RuntimeError):
        jdbc.staged_merge(_Frame(), "jdbc:x", "t", ["show_id", "date_issued"], {}, lambda: rec)
    assert rec.log == ["MERGE", "ROLLBACK", "DROP", "COMMIT", "CLOSE"]


def test_daily_jdbc_load_normalises_then_merges(spark, monkeypatch):
    import datetime as dt

    from marquee.plans import snapshot_jobs as sj

    seen = {}

    def fake_staging(df, url, base, options, schema=None, run_id=None):
        seen["columns"] = df.columns
        seen["rows"] = df.count()
        return "stg_snapshots_1"

    monkeypatch.setattr(jdbc, "create_staging", fake_staging)
    cols = ["show_id", "type", "title", "director", "cast", "country", "date_added",
            "release_year", "duration", "listed_in", "description", "rating", "source_file"]
    delivery = spark.createDataFrame(
        [("s1", "Movie", "T", None, None, "Spain", None, " 2019", "90 min", "D", "d", "PG", "f")],
        ", ".join(f"`{c}` string" for c in cols))
    rec = _Recorder()
    name = sj.load_snapshot_day_jdbc(spark, delivery, "jdbc:x", "snapshots", dt.date(2024, 1, 1),
                                     {}, lambda: rec)
    assert name == "stg_snapshots_1"
    assert seen == {"columns": sj.SNAPSHOT_COLUMNS, "rows": 1}
    assert rec.log == ["MERGE", "ANALYZE", "DROP", "COMMIT", "CLOSE"]
