import collections
import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from duck_tables import canon, duck_for
from marquee.operators.upsert import UpsertConflictError, keyed_upsert, plan_upsert
from marquee.plans import snapshot_jobs as sj
from marquee.session import new_run_dir
from marquee.sources.tables import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA, SNAPSHOT_VALUE_COLUMNS

KEYS = ["show_id", "date_issued"]
SCHEMA = "show_id string, date_issued int, title string"


def _rows(df):
    return canon(df.select("show_id", "date_issued", "title").collect())


def test_upsert_cases(spark):
    target = spark.createDataFrame([
        ("a", 20240101, "old"), ("b", 20240101, "old"), ("c", 20240101, "old"),
        ("e", 20240101, "old"), (None, 20240101, "old")], SCHEMA)
    source = spark.createDataFrame([
        ("a", 20240101, "new"), ("b", 20240101, None), ("d", 20240101, "new"),
        ("e", 20240102, "new"), (None, 20240101, "new"),
        ("f", 20240101, "x"), ("f", 20240101, "y")], SCHEMA)
    got = _rows(keyed_upsert(target, source, KEYS))
    assert got == canon([
        ("a", 20240101, "new"), ("b", 20240101, None), ("c", 20240101, "old"),
        ("d", 20240101, "new"), ("e", 20240101, "old"), ("e", 20240102, "new"),
        (None, 20240101, "old"), (None, 20240101, "new"),
        ("f", 20240101, "x"), ("f", 20240101, "y")])


def test_upsert_conflict_raises_and_quarantine_keeps_target(spark):
    target = spark.createDataFrame([("g", 20240101, "old"), ("h", 20240101, "old")], SCHEMA)
    source = spark.createDataFrame([("g", 20240101, "x"), ("g", 20240101, "y"),
                                    ("h", 20240101, "new")], SCHEMA)
    with pytest.raises(UpsertConflictError):
        keyed_upsert(target, source, KEYS)
    plan = plan_upsert(target, source, KEYS)
    assert _rows(plan.merged) == canon([("g", 20240101, "old"), ("h", 20240101, "new")])
    assert sorted(r.title for r in plan.conflicts.collect()) == ["x", "y"]


def test_target_row_held_twice_is_replaced_in_each(spark):
    target = spark.createDataFrame([("k", 1, "t1"), ("k", 1, "t2")], SCHEMA)
    source = spark.createDataFrame([("k", 1, "s")], SCHEMA)
    assert _rows(keyed_upsert(target, source, KEYS)) == canon([("k", 1, "s"), ("k", 1, "s")])


def _catalog(spark, rows):
    cols = ["show_id", "type", "title", "director", "cast", "country", "date_added",
            "release_year", "duration", "listed_in", "description", "rating", "source_file"]
    full = [(s, "Movie", t, None, None, "Spain", None, " 2019", "90 min", "Dramas", "d", "PG", "f")
            for s, t in rows]
    return spark.createDataFrame(full, ", ".join(f"`{c}` string" for c in cols))


def _write_target(spark, rows):
    path = new_run_dir(spark, "test-target")
    df = spark.createDataFrame(rows, SNAPSHOT_SCHEMA)
    df.write.partitionBy("date_issued").parquet(path)
    return path


def _snap(day, sid, title):
    return (day, sid, "Movie", title, "Spain", 2019, "90 min", "Dramas", "d", "PG")


@pytest.mark.parametrize("name", ["snapshot_latest", "snapshot_as_of", "snapshot_day_counts",
                                  "snapshot_key_audit", "upsert_conflicts", "normalize_catalog",
                                  "keyed_upsert", "delivery_vs_snapshot"])
def test_snapshot_views_match_sql(spark, tables_dir, name):
    got = getattr(sj, name + "_job")(spark, tables_dir).collect()
    want = duck_for(tables_dir).execute(getattr(sj, name.upper() + "_SQL")).fetchall()
    assert canon(got) == canon(want)


def _history(spark, folder):
    rows = spark.read.parquet(f"{folder}/snapshots.parquet").collect()
    per_day = collections.Counter((r.show_id, r.date_issued) for r in rows if r.show_id is not None)
    bad = {s for (s, _), n in per_day.items() if n > 1}
    shows = collections.defaultdict(list)
    for r in rows:
        if r.show_id is not None and r.show_id not in bad:
            shows[r.show_id].append((r.date_issued, tuple(r[c] for c in SNAPSHOT_VALUE_COLUMNS)))
    return {s: sorted(v) for s, v in shows.items()}


def test_changes_and_scd2_against_brute_force(spark, tables_dir):
    history = _history(spark, tables_dir)
    want_changes, want_versions = set(), set()
    for s, days in history.items():
        start = 0
        for i in range(1, len(days)):
            (d0, v0), (d1, v1) = days[i - 1], days[i]
            diff = tuple(c for c, a, b in zip(SNAPSHOT_VALUE_COLUMNS, v0, v1) if a != b)
            if diff:
                want_changes.add((s, d1, d0, diff))
                want_versions.add((s, days[start][0], d0) + days[start][1])
                start = i
        want_versions.add((s, days[start][0], days[-1][0]) + days[start][1])
    snaps = spark.read.parquet(f"{tables_dir}/snapshots.parquet")
    got = {(r[0], r[1], r[2], tuple(r[3])) for r in sj.snapshot_changes(snaps).collect()}
    assert got == want_changes
    assert {tuple(r) for r in sj.snapshot_scd2(snaps).collect()} == want_versions


def test_day_diff_against_brute_force(spark, tables_dir):
    rows = spark.read.parquet(f"{tables_dir}/snapshots.parquet").collect()
    sets = collections.defaultdict(lambda: (set(), set()))
    for r in rows:
        if r.show_id is None or r.date_issued not in (20231231, 20240101):
            continue
        sets[r.show_id][0 if r.date_issued == 20231231 else 1].add(
            tuple(r[c] for c in SNAPSHOT_VALUE_COLUMNS))
    want = set()
    for s, (a, b) in sets.items():
        if b and not a:
            want.add((s, "added"))
        elif a and not b:
            want.add((s, "removed"))
        elif a != b:
            want.add((s, "changed"))
    snaps = spark.read.parquet(f"{tables_dir}/snapshots.parquet")
    assert {tuple(r) for r in sj.snapshot_day_diff(snaps, 20231231, 20240101).collect()} == want


_keys = st.sampled_from(["a", "b", "c", None])
_row_lists = st.lists(st.tuples(_keys, st.sampled_from([1, 2]), st.sampled_from(["x", "y", None])),
                 max_size=6)


def _brute_merge(target, source):
    present = [r for r in source if r[0] is not None]
    counts = collections.Counter((r[0], r[1]) for r in present)
    tkeys = collections.Counter((r[0], r[1]) for r in target if r[0] is not None)
    out = []
    for r in target:
        k = (r[0], r[1])
        if r[0] is None or counts[k] == 0 or counts[k] >= 2:
            out.append(r)
    for r in source:
        k = (r[0], r[1])
        if r[0] is None or tkeys[k] == 0:
            out.append(r)
        elif counts[k] == 1:
            out.extend([r] * tkeys[k])
    return canon(out)


@settings(max_examples=10, deadline=None)
@given(_row_lists, _row_lists)
def test_upsert_matches_brute_force_and_keeps_target_keys(spark, target, source):
    t = spark.createDataFrame(target, SCHEMA)
    s = spark.createDataFrame(source, SCHEMA)
    merged = plan_upsert(t, s, KEYS).merged
    got = _rows(merged)
    assert got == _brute_merge(target, source)
    target_keys = {(r[0], r[1]) for r in target if r[0] is not None}
    assert target_keys <= {(r[0], r[1]) for r in got if r[0] is not None}
    unique = {(r[0], r[1]): r for r in source if r[0] is not None}
    if len(unique) == len([r for r in source if r[0] is not None]) and unique:
        s_unique = spark.createDataFrame(list(unique.values()), SCHEMA)
        once = keyed_upsert(t, s_unique, KEYS)
        assert _rows(keyed_upsert(once, s_unique, KEYS)) == _rows(once)


def test_upsert_reads_each_side_once(spark, data_root):
    plan = sj.keyed_upsert_job(spark, f"{data_root}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2
