import collections
import datetime as dt
import json
import re

import pytest
from marquee.plans import feed_jobs as fj

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z$")
PLAIN = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
SCHEMA = "path string, line_no long, arrived_at timestamp_ntz, value string"
T0 = dt.datetime(2024, 1, 3, 8, 0, 0)

# Feed lines made up for the test: one per validation branch.
LINES = [
    '{"show_id": "s1", "op": "upsert", "updated_at": "2024-01-03T07:00:00.5Z", "type": "Movie", '
    '"release_year": " 2019", "genres": ["b", "a"]}',
    '{"show_id": "s1", "op": "delete", "updated_at": "2024-01-03 06:00:00"}',
    '{"show_id": "s2", "op": "upsert", "updated_at": "2024-01-03T05:00:00Z", "release_year": 2001}',
    '{"show_id": "s2", "op": "upsert", "updated_at": "2024-01-03T05:00:00Z", "release_year": 2002}',
    "",
    "   ",
    '{"show_id": "s3", "op": "upsert", "updated_at": "2024-01-0',
    "[1, 2]",
    '{"show_id": 5, "op": "upsert", "updated_at": "2024-01-03 06:00:00"}',
    '{"show_id": "", "op": "upsert", "updated_at": "2024-01-03 06:00:00"}',
    '{"show_id": "s4", "op": "UPSERT", "updated_at": "2024-01-03 06:00:00"}',
    '{"show_id": "s4", "op": "upsert", "updated_at": "2024-01-03T06:00:00"}',
    '{"show_id": "s4", "op": "upsert", "updated_at": 1704261600}',
    '{"show_id": "s5", "op": "delete", "updated_at": "2024-01-03T06:00:00Z"}',
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("f1.jsonl", i + 1, T0 + dt.timedelta(minutes=i), v) for i, v in enumerate(LINES)]
    return spark.createDataFrame(rows, SCHEMA)


def test_quarantine_reasons(lines):
    got = {r.line_no: r.reason for r in fj.feed_parse_quarantine(lines).collect()}
    assert got == {7: "not_json", 8: "not_json", 9: "missing_show_id", 10: "missing_show_id",
                   11: "bad_op", 12: "bad_timestamp", 13: "bad_timestamp"}


def test_latest_state_orders_by_update_time(lines):
    got = {r.show_id: r for r in fj.feed_latest_state(lines).collect()}
    assert set(got) == {"s1", "s2"}
    assert got["s1"].release_year == 2019 and got["s1"].genres == ["b", "a"]
    assert got["s1"].updated_at == dt.datetime(2024, 1, 3, 7, 0, 0, 500000)
    # Same update time: the later arrival wins.
    assert got["s2"].release_year == 2002


def test_late_records(lines):
    got = {r.line_no: r.lateness_seconds for r in fj.feed_late_records(lines).collect()}
    # Line 1 landed 3599.5 seconds after its update: not more than an hour.
    assert got == {2: 7260, 3: 10920, 4: 10980, 14: 7980}


def _classify(value):
    if value.strip() == "":
        return "blank", None
    try:
        o = json.loads(value)
    except ValueError:
        return "not_json", None
    if not isinstance(o, dict):
        return "not_json", None
    if not isinstance(o.get("show_id"), str) or o["show_id"] == "":
        return "missing_show_id", None
    if o.get("op") not in ("upsert", "delete"):
        return "bad_op", None
    s = o.get("updated_at")
    if not isinstance(s, str) or not (ISO.match(s) or PLAIN.match(s)):
        return "bad_timestamp", None
    main = s.rstrip("Z").replace("T", " ")
    base, _, frac = main.partition(".")
    ts = dt.datetime.strptime(base, "%Y-%m-%d %H:%M:%S")
    if frac:
        ts += dt.timedelta(microseconds=int((frac + "000000")[:6]))
    return None, (o, ts)


def test_feed_jobs_against_brute_force(spark, tables_dir):
    feed = spark.read.parquet(f"{tables_dir}/title_feed.parquet")
    rows = feed.collect()
    quarantine, valid = set(), []
    for r in rows:
        reason, rec = _classify(r.value)
        if reason == "blank":
            continue
        if reason:
            quarantine.add((r.path, r.line_no, r.value, reason))
        else:
            valid.append((r, rec[0], rec[1]))
    assert {tuple(x) for x in fj.feed_parse_quarantine(feed).collect()} == quarantine

    first = {}
    for r, o, _ in valid:
        k = (r.arrived_at, r.path, r.line_no)
        cur = first.get(r.value)
        first[r.value] = (min(k, cur[0]) if cur else k, o["show_id"], (cur[2] if cur else 0) + 1)
    want = {(k[1], k[2], s, n) for k, s, n in first.values()}
    assert {tuple(x) for x in fj.feed_dedup(feed).collect()} == want

    late = {(r.path, r.line_no, o["show_id"], int((r.arrived_at - ts).total_seconds() // 1))
            for r, o, ts in valid if (r.arrived_at - ts).total_seconds() > 3600}
    assert {tuple(x) for x in fj.feed_late_records(feed).collect()} == late

    best = {}
    for r, o, ts in valid:
        k = (ts, r.arrived_at, r.path, r.line_no)
        if o["show_id"] not in best or k > best[o["show_id"]][0]:
            best[o["show_id"]] = (k, o)
    live = {s for s, (_, o) in best.items() if o["op"] == "upsert"}
    assert {r.show_id for r in fj.feed_latest_state(feed).collect()} == live

    keys = collections.Counter()
    for r in rows:
        try:
            o = json.loads(r.value)
        except ValueError:
            continue
        if isinstance(o, dict):
            keys[tuple(sorted(o))] += 1
    got = {tuple(r.keys): r.lines for r in fj.feed_schema_drift(feed).collect()}
    assert got == dict(keys)


def test_apply_feed_to_snapshot(spark):
    from marquee.sources.tables import SNAPSHOT_SCHEMA

    snaps = spark.createDataFrame([
        (20240101, "a", "Movie", "A", "Spain", 2001, "90 min", "Dramas", "desc a", "PG"),
        (20231231, "a", "Movie", "A0", "Spain", 2001, "90 min", "Dramas", "old a", "PG"),
        (20240101, "b", "Movie", "B", "Peru", 2002, "80 min", "Comedies", "desc b", "R"),
        (20240101, "c", "TV Show", "C", "Chile", 2003, "1 Season", "Docuseries", "desc c", "G"),
    ], SNAPSHOT_SCHEMA)
    # Made-up feed lines: an upsert of a, a delete of b, a new show d, and an
    # upsert of c that lands after the cutoff day.
    values = [
        '{"show_id": "a", "op": "upsert", "updated_at": "2024-01-02T10:00:00Z", "type": "Movie", '
        '"title": "A2", "country": "Spain", "duration": "95 min", "rating": "PG", '
        '"release_year": 2001, "genres": ["Dramas", "Thrillers"]}',
        '{"show_id": "b", "op": "delete", "updated_at": "2024-01-02 11:00:00"}',
        '{"show_id": "d", "op": "upsert", "updated_at": "2024-01-02T12:00:00Z", "title": "D"}',
        '{"show_id": "c", "op": "delete", "updated_at": "2024-01-03T00:00:00Z"}',
    ]
    lines = spark.createDataFrame([("f", i + 1, T0, v) for i, v in enumerate(values)], SCHEMA)
    got = {r.show_id: r for r in fj.apply_feed_to_snapshot(snaps, lines, 20240102).collect()}
    assert set(got) == {"a", "c", "d"}
    assert all(r.date_issued == 20240102 for r in got.values())
    assert (got["a"].title, got["a"].listed_in, got["a"].description) == (
        "A2", "Dramas, Thrillers", "desc a")
    assert got["c"].title == "C" and got["d"].title == "D" and got["d"].description is None
    assert got["d"].listed_in is None


def test_split_feed_writes_quarantine_and_typed_records(spark, lines):
    from marquee.session import new_run_dir

    out = new_run_dir(spark, "test-feed-split")
    quarantine = fj.split_feed(spark, lines, out)
    assert quarantine.count() == 7
    records = spark.read.parquet(f"{out}/records")
    assert records.count() == 5
    assert dict(records.dtypes)["updated_at"] == "timestamp"
    assert dict(records.dtypes)["genres"] == "array<string>"


def test_feed_reports_do_not_depend_on_the_session_time_zone(spark, data_root):
    feed = spark.read.parquet(f"{data_root}/sf0.01/title_feed.parquet")

    def snapshot():
        lags = sorted(tuple(r) for r in fj.feed_arrival_lag_quantiles(feed).collect())
        late = sorted(tuple(r) for r in fj.feed_late_records(feed).collect())
        return lags, late

    utc = snapshot()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert snapshot() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_arrival_lag_quantiles_rank_error(spark, tables_dir):
    feed = spark.read.parquet(f"{tables_dir}/title_feed.parquet")
    lags = collections.defaultdict(list)
    for r in feed.collect():
        reason, rec = _classify(r.value)
        if reason is None:
            lags[r.arrived_at.date()].append((r.arrived_at - rec[1]).total_seconds())
    got = fj.feed_arrival_lag_quantiles(feed).collect()
    assert {r.arrival_date for r in got} == set(lags)
    for r in got:
        values = sorted(lags[r.arrival_date])
        n = len(values)
        assert r.records == n
        for v, q in ((r.p50_lag, 0.5), (r.p95_lag, 0.95)):
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-6]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_each_line_is_parsed_once(spark, data_root):
    feed = spark.read.parquet(f"{data_root}/sf0.01/title_feed.parquet")
    for df in (fj.feed_latest_state(feed), fj.feed_parse_quarantine(feed), fj.feed_late_records(feed)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("parseJson") == 1


def test_schema_drift_needs_the_whole_line_to_be_json(spark):
    # Made-up lines: a valid object, one with trailing text, and a cut-off one.
    values = ['{"a": 1, "b": null}', '{"a": 1} trailing', '{"a": 1, "b"']
    lines = spark.createDataFrame([("f", i + 1, T0, v) for i, v in enumerate(values)], SCHEMA)
    got = [(tuple(r.keys), r.lines) for r in fj.feed_schema_drift(lines).collect()]
    assert got == [(("a", "b"), 1)]


def test_trailing_text_makes_a_line_invalid(spark):
    # Made-up lines: valid, then the same object followed by extra text.
    good = '{"show_id": "s1", "op": "upsert", "updated_at": "2024-01-03 06:00:00"}'
    values = [good, good + " extra", good + ", 5", "  " + good + "  "]
    lines = spark.createDataFrame([("f", i + 1, T0, v) for i, v in enumerate(values)], SCHEMA)
    got = {r.line_no: r.reason for r in fj.feed_parse_quarantine(lines).collect()}
    assert got == {2: "not_json", 3: "not_json"}
