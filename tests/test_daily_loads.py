"""The loads that run each day, on small inputs that the tests write."""

import collections
import datetime as dt
import re
from marquee.plans import catalog_entities, member_reports
from marquee.session import new_run_dir
from marquee.sources import files
from marquee.sources.tables import SNAPSHOT_COLUMNS


def row(day, show, title="t"):
    return (day, show, "Movie", title, "Spain", 2019, "90 min", "Dramas", "d", "PG")


def csv_file(folder, name, header, *lines):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([header, *lines]) + "\n")


def test_members_keep_their_uuids(spark):
    members = spark.createDataFrame([("1", "A"), ("1", "A"), ("01", "B"), (None, "C")], "id string, first_name string")
    members = members.selectExpr("*", "'x' AS last_name", "'e' AS email", "'g' AS gender")
    lookup = spark.createDataFrame([("1", "u1"), ("9", None), (None, "u3")], "id string, uuid string")
    day, out = dt.date(2024, 1, 1), new_run_dir(spark, "test-members")
    first = member_reports.member_daily_load(spark, members, lookup, day, out)
    assert [r.id for r in first.where("is_new").collect()] == ["01"]
    assert first.where("NOT is_new").count() == 3
    assert spark.read.parquet(f"{out}/enriched").count() == 3
    again = member_reports.member_daily_load(spark, members, first, day, new_run_dir(spark, "test-members"))
    assert again.drop("is_new").exceptAll(first.drop("is_new")).isEmpty() and again.count() == 4


def test_names_become_entities(spark):
    titles = spark.createDataFrame([("s1", "Ann, Bo", "Ann,,", "Spain", None), ("s1", "Ann", None, "Spain", "Ann"),
                                    (None, None, None, None, None)],
                                   "show_id string, director string, cast string, country string, listed_in string")
    got = catalog_entities.relational_model(spark, titles, new_run_dir(spark, "test-model")).collect()
    assert collections.Counter((r.show_id, r.link, r.name) for r in got) == dict.fromkeys(
        [("s1", "director", "Ann"), ("s1", "director", "Bo"), ("s1", "cast", "Ann"), ("s1", "country", "Spain"),
         ("s1", "genre", "Ann")], 1)
    ids = {(r.link, r.name): r.entity_id for r in got}
    assert ids["director", "Ann"] == ids["cast", "Ann"] != ids["genre", "Ann"] and len(set(ids.values())) == 4


def test_only_whole_json_objects_are_records(spark, tmp_path):
    good = ['{"show_id": "s1", "extra": {"score": 9.50, "tags": ["a 1"]}, "release_year": 2019, "title": "No. \\"7\\""}']
    bad = ['{"show_id": "s1"} more', '[{"show_id": "s1"}]', "{'show_id': 's1'}", '{"show_id": ', "7"]
    (tmp_path / "feed.jsonl").write_text("\n".join([*good, "", "  ", *bad]) + "\n")
    got = files.read_feed_json(spark, str(tmp_path)).collect()
    assert sorted(r._corrupt_record for r in got if r._corrupt_record) == sorted(bad)
    (record,) = [r for r in got if r._corrupt_record is None]
    assert (record.show_id, record.extra.score, record.extra.tags, record.release_year, record.title) == (
        "s1", "9.50", ["a 1"], "2019", 'No. "7"')
    assert all(r.show_id is None for r in got if r._corrupt_record)


def test_new_uuids_are_version_4(spark):
    members = spark.createDataFrame([("5", "A", "x", "e", "g")],
                                    "id string, first_name string, last_name string, email string, gender string")
    lookup = spark.createDataFrame([], "id string, uuid string")
    (made,) = member_reports.member_daily_load(spark, members, lookup, dt.date(2024, 1, 1),
                                               new_run_dir(spark, "test-uuid")).collect()
    assert re.fullmatch("[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", made.uuid)
