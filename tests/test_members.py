import datetime as dt
import re

import pytest

from duck_tables import canon, duck_for
from marquee.plans import member_reports as mr
from marquee.session import new_run_dir
from marquee.sources.files import EXACT_CSV_OPTIONS

MEMBER_SCHEMA = ("id string, first_name string, last_name string, email string, gender string, "
                 "ip_address string")


def test_enrichment_edge_cases(spark):
    members = spark.createDataFrame([
        ("1", "Ana", "Ruiz", "a@x", "F", "ip"), ("2", "Bo", None, "b@x", "M", "ip"),
        ("3", "Cy", "O'Neil", "c@x", "M", "ip"), ("04", "Di", "Wu", "d@x", "F", "ip"),
        (None, "Ed", "Fox", "e@x", "M", "ip")], MEMBER_SCHEMA)
    lookup = spark.createDataFrame([("1", "u1"), ("2", "u2"), ("3", "u3a"), ("3", "u3b"),
                                    ("4", "u4"), (None, "u5")], "id string, uuid string")
    got = [(r.user_id, r.full_name, r.date_issued)
           for r in mr.enrich_users(members, lookup, dt.date(2024, 1, 1)).collect()]
    assert sorted(got, key=repr) == sorted([("u1", "Ana Ruiz", "20240101"), ("u2", None, "20240101"),
                                            ("u3a", "Cy O'Neil", "20240101"),
                                            ("u3b", "Cy O'Neil", "20240101")], key=repr)
    assert mr.enrich_users(members, lookup, dt.date(2024, 1, 1)).columns == mr.ENRICHED_COLUMNS
    unmatched = sorted((r.id or "") for r in mr.members_unmatched(members, lookup).collect())
    assert unmatched == ["", "04"]
    orphans = sorted((r.id or "") for r in mr.lookup_orphan_ids(members, lookup).collect())
    assert orphans == ["", "4"]


def test_enrichment_from_csv_round_trip(spark, data_root):
    base = f"{data_root}/odd"
    paths = {}
    for t in ("members", "member_ids"):
        paths[t] = new_run_dir(spark, f"test-{t}")
        spark.read.parquet(f"{base}/{t}.parquet").write.options(**EXACT_CSV_OPTIONS).csv(paths[t])
    got = mr.enrich_users_from_csv(spark, paths["members"], paths["member_ids"],
                                   dt.date(2024, 1, 1), **EXACT_CSV_OPTIONS).collect()
    want = duck_for(base).execute(mr.ENRICH_USERS_SQL).fetchall()
    assert canon(got) == canon(want)


SQL_REPORTS = ["members_unmatched", "lookup_orphan_ids", "lookup_duplicate_ids", "members_dedup",
               "member_email_duplicates", "email_domain_counts", "gender_counts"]


@pytest.mark.parametrize("name", SQL_REPORTS)
def test_member_reports_match_sql(spark, tables_dir, name):
    got = getattr(mr, name + "_job")(spark, tables_dir).collect()
    want = duck_for(tables_dir).execute(getattr(mr, name.upper() + "_SQL")).fetchall()
    assert canon(got) == canon(want)


def test_uuid_check_and_quarantine(spark, tables_dir):
    lookup = spark.read.parquet(f"{tables_dir}/member_ids.parquet")
    out = new_run_dir(spark, "test-lookup")
    got = mr.quarantine_lookup(spark, lookup, out).collect()
    want = duck_for(tables_dir).execute(mr.UUID_FORMAT_CHECK_SQL).fetchall()
    assert canon(got) == canon(want)
    assert spark.read.parquet(f"{out}/clean").count() + len(got) == lookup.count()


def test_assigned_keys_are_stable_distinct_v4(spark, tables_dir):
    members = spark.read.parquet(f"{tables_dir}/members.parquet")
    keyed = mr.assign_uuid(spark, members)
    first = sorted(r.member_key for r in keyed.collect())
    assert first == sorted(r.member_key for r in keyed.collect())
    assert len(first) == members.count() == len(set(first))
    pattern = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert all(pattern.match(k) for k in first)
