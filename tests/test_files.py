import os

import pytest

from marquee.session import local_path, new_run_dir
from marquee.sources import files as fs

HEADER = fs.CATALOG_HEADER


def _write(root, rel, text):
    full = os.path.join(local_path(root), rel)
    os.makedirs(os.path.dirname(full), exist_ok=True)
    with open(full, "w", encoding="utf-8", newline="") as f:
        f.write(text)


@pytest.fixture()
def tree(spark):
    root = new_run_dir(spark, "test-tree")
    row = "s1,Movie,T,,,Spain,,2020,90 min,Dramas,plain,PG\n"
    _write(root, "catalog/a.csv", HEADER + "\n" + row + "\n")
    _write(root, "catalog/sub/B.CSV", HEADER + "\n" + 's2,Movie,"say ""hi"", ok",,,"A, B",,2021,'
           '80 min,Dramas,"two\nlines",PG\n' + "s3,Movie,short\n" + row.strip() + ",extra\n")
    _write(root, "catalog/n.txt", "not csv\n")
    _write(root, "catalog/_h.csv", HEADER + "\n" + row)
    _write(root, "catalog/empty.csv", "")
    _write(root, "legacy/old.csv", "type,show_id" + HEADER[len("show_id,type"):] + "\n" + row)
    return root


def test_tree_scan_reads_only_catalog_csv_files(spark, tree):
    df = fs.scan_csv_tree(spark, tree)
    rows = sorted((r.show_id, r.title, r.country, r.description, r.rating, r.source_file)
                  for r in df.collect())
    assert rows == [
        ("s1", "T", "Spain", "plain", "PG", "catalog/a.csv"),
        ("s1", "T", "Spain", "plain", "PG", "catalog/sub/B.CSV"),
        ("s2", 'say "hi", ok', "A, B", "two\nlines", "PG", "catalog/sub/B.CSV"),
        ("s3", "short", None, None, None, "catalog/sub/B.CSV"),
    ]


def test_tree_scan_fails_on_reordered_headers(spark, tree):
    _write(tree, "catalog/c.csv", "type,show_id" + HEADER[len("show_id,type"):] + "\ns9,Movie\n")
    with pytest.raises(Exception):
        fs.scan_csv_tree(spark, tree).collect()


def test_default_csv_splits_quoted_line_breaks(spark, tree):
    default = fs.read_csv(spark, f"{local_path(tree)}/catalog/sub/B.CSV").collect()
    multi = fs.read_csv(spark, f"{local_path(tree)}/catalog/sub/B.CSV", multiline=True).collect()
    assert len(default) == 4 and len(multi) == 3


def test_header_check_reads_hidden_files_too(spark, tree):
    paths = ["catalog/a.csv", "catalog/_h.csv", "legacy/old.csv", "catalog/empty.csv"]
    got = {r.path: r.header for r in fs.header_mismatches(spark, tree, paths).collect()}
    assert got == {"legacy/old.csv": "type,show_id" + HEADER[len("show_id,type"):],
                   "catalog/empty.csv": None}


def test_named_extract_skips_unreadable_inputs(spark, tree):
    root = local_path(tree)
    inputs = [f"{root}/catalog/a.csv", f"{root}/catalog/_h.csv", f"{root}/missing.csv",
              f"{root}/catalog/sub/B.CSV"]
    datasets = fs.named_extract(spark, inputs)
    report = {r.name: (r.path, r.records) for r in fs.dataset_report(spark, datasets).collect()}
    assert report == {"a": (inputs[0], 1), "_h": (inputs[1], 1), "B": (inputs[3], 4)}


def test_land_dataset_writes_one_table_per_stem(spark, tree):
    listing = fs.list_files(spark, tree)
    manifest = fs.landing_manifest(listing.withColumn(
        "path", fs.relative_path(listing.path, tree)))
    assert sorted(r.stem for r in manifest.collect()) == ["B", "a"]
    dest = new_run_dir(spark, "landed")
    fs.land_dataset(spark, manifest, tree, dest, manifest_only=True)
    assert not os.path.exists(local_path(dest))
    fs.land_dataset(spark, manifest, tree, dest)
    assert spark.read.parquet(f"{dest}/stem=a").count() == 1
    assert spark.read.parquet(f"{dest}/stem=B").count() == 3
    fs.land_dataset(spark, manifest, tree, dest)
    assert spark.read.parquet(f"{dest}/stem=B").count() == 3
    assert os.path.exists(os.path.join(local_path(tree), "catalog/a.csv"))


def test_file_name_clashes(spark):
    listing = spark.createDataFrame(
        [("l/p/x/a.csv",), ("l/p/y/a.csv",), ("l/p/y/A.csv",), ("l/q/a.csv",)], "path string")
    got = [tuple(r) for r in fs.file_name_clashes(listing).collect()]
    assert got == [("l/p", "a.csv", 2, ["l/p/x/a.csv", "l/p/y/a.csv"])]


def test_json_keeps_corrupt_lines(spark):
    root = new_run_dir(spark, "test-json")
    # Made-up feed lines: one valid object and one cut-off line.
    _write(root, "f.jsonl", '{"show_id": "s1", "release_year": 2019, "extra": {"score": 7.5}}\n'
           '{"show_id": "s2", "op\n\n')
    rows = sorted(fs.read_feed_json(spark, root).collect(), key=lambda r: r.show_id or "")
    assert rows[0]._corrupt_record == '{"show_id": "s2", "op' and rows[0].show_id is None
    assert rows[1].release_year == "2019" and rows[1].extra.score == "7.5"
    assert len(rows) == 2


def test_checked_load_sets_bad_headers_aside(spark, tree):
    paths = ["catalog/a.csv", "legacy/old.csv", "catalog/sub/B.CSV"]
    rows, bad = fs.load_checked_catalog(spark, tree, paths)
    assert [r.path for r in bad.collect()] == ["legacy/old.csv"]
    assert sorted({r.source_file for r in rows.collect()}) == ["catalog/a.csv", "catalog/sub/B.CSV"]


def test_json_schema_inference_keeps_corrupt_lines(spark):
    root = new_run_dir(spark, "test-json-infer")
    # Made-up lines: one object and one broken line.
    _write(root, "x.json", '{"z":1,"a":{"b":[1.5]}}\n{bad\n')
    df = fs.read_json(spark, root)
    assert df.dtypes == [("_corrupt_record", "string"), ("a", "struct<b:array<double>>"),
                         ("z", "bigint")]
    assert sorted((r._corrupt_record or "") for r in df.collect()) == ["", "{bad"]


def test_named_extract_can_raise_on_unreadable_inputs(spark, tree):
    root = local_path(tree)
    with pytest.raises(Exception):
        fs.named_extract(spark, [f"{root}/catalog/a.csv", f"{root}/missing.csv"],
                         skip_unreadable=False)


def test_feed_json_keeps_numbers_as_written(spark):
    root = new_run_dir(spark, "test-json-numbers")
    # Made-up line with a number written with a trailing zero.
    _write(root, "f.jsonl", '{"show_id": "s2", "release_year": 2019.50, "extra": {"score": 9.50}}\n')
    row = fs.read_feed_json(spark, root).first()
    assert (row.release_year, row.extra.score) == ("2019.50", "9.50")


def test_line_reader_streams_in_bounded_chunks(tmp_path):
    from marquee.sources.lines import iter_lines

    cases = {"a": "x\ny\n", "b": "x\r\ny", "c": "", "d": "\n\n", "e": "solo"}
    for name, text in cases.items():
        path = tmp_path / name
        path.write_bytes(text.encode("utf-8"))
        want = text.split("\n")
        if want[-1] == "":
            want.pop()
        want = [w[:-1] if w.endswith("\r") else w for w in want]
        got = [line for part in iter_lines(str(path), chunk=3, batch=2) for line in part]
        assert got == want
        assert all(len(part) <= 2 for part in iter_lines(str(path), chunk=3, batch=2))
        assert [line for part in iter_lines(str(path), max_lines=1, chunk=2) for line in part] == want[:1]


def test_files_of_one_stem_with_different_headers_land_together(spark):
    root, dest = new_run_dir(spark, "test-stems"), new_run_dir(spark, "test-landed")
    _write(root, "catalog/1/x.csv", "a,b\n1,2\n")
    _write(root, "catalog/2/x.csv", "b,c\n3,4\n")
    manifest = spark.createDataFrame([(f"catalog/{i}/x.csv", "x", 8, None) for i in (1, 2)],
                                     "path string, stem string, length long, modified timestamp")
    fs.land_dataset(spark, manifest, root, dest)
    landed = spark.read.parquet(dest)
    assert sorted(map(tuple, landed.select("a", "b", "c").collect()), key=str) == [
        ("1", "2", None), (None, "3", "4")]


def test_repeated_header_names_are_numbered(spark):
    root = new_run_dir(spark, "test-repeated")
    _write(root, "r.csv", "id,id,v\n1,2,3\n")
    _, df = fs.named_extract(spark, [f"{root}/r.csv"])["r"]
    assert df.columns == ["id", "id_2", "v"]
    assert [tuple(r) for r in df.collect()] == [("1", "2", "3")]


def test_tree_scan_keeps_file_names_and_compares_headers_exactly(spark):
    root = new_run_dir(spark, "test-names") + "/catalog/in"
    _write(root, "other/z.csv", "q\n1\n")
    _write(root, "catalog/my file+1.csv", HEADER + "\ns1,Movie\n")
    rows = fs.scan_csv_tree(spark, root).collect()
    assert [(r.show_id, r.source_file) for r in rows] == [("s1", "catalog/my file+1.csv")]
    _write(root, "catalog/upper.csv", HEADER.upper() + "\ns2,Movie\n")
    with pytest.raises(ValueError):
        fs.scan_csv_tree(spark, root)


def test_unseen_file_with_a_good_header_is_set_aside(spark, tree):
    rows, bad = fs.load_checked_catalog(spark, tree, ["catalog/a.csv", "catalog/_h.csv"])
    assert rows.count() == 1 and [r.path for r in bad.collect()] == ["catalog/_h.csv"]


def test_only_new_files_land(spark, tree):
    dest = new_run_dir(spark, "landed-runs")

    def landed():
        return sorted(tuple(r) for r in fs.land_new_files(spark, tree, dest).collect())

    first = [("catalog/a.csv", "a", 1, 1), ("catalog/sub/B.CSV", "B", 1, 3), ("legacy/old.csv", "old", 1, 1)]
    assert landed() == first
    assert landed() == first
    _write(tree, "other/a.csv", "Title,show_id\nnew,s8\nnew,s8\n")
    _write(tree, "other/only header.csv", HEADER + "\n")
    os.utime(os.path.join(local_path(tree), "other/a.csv"), (1, 1))  # delivered late, with an old date
    more = sorted([*first, ("other/a.csv", "a", 2, 2), ("other/only header.csv", "only header", 2, 0)])
    assert landed() == more
    assert sorted((r.stem, r.show_id) for r in fs.read_landed(spark, f"{dest}/tables", ["show_id", "title"]).collect()) == [
        ("B", "s1"), ("B", "s2"), ("B", "s3"), ("a", "s1"), ("a", "s8"), ("a", "s8"), ("old", "Movie")]


@pytest.mark.parametrize("stops_in", ["delivered_rows", "createDataFrame"])
def test_a_stopped_landing_is_repeated(spark, tree, monkeypatch, stops_in):
    """The run stops before or after its tables are written."""
    dest, target = new_run_dir(spark, "landed-stopped"), fs if stops_in == "delivered_rows" else type(spark)
    whole = getattr(target, stops_in)

    def stop(*args, **kwargs):
        if stops_in == "delivered_rows" or "path string" in args:
            raise RuntimeError("stopped for this test")
        return whole(*args, **kwargs)

    with monkeypatch.context() as stopped:
        stopped.setattr(target, stops_in, stop)
        with pytest.raises(Exception, match="stopped for this test"):
            fs.land_new_files(spark, tree, dest)
    _write(tree, "catalog/c.csv", HEADER + "\ns5,Movie\n")
    got = sorted((r.path, r.records) for r in fs.land_new_files(spark, tree, dest).collect())
    assert got == [("catalog/a.csv", 1), ("catalog/c.csv", 1), ("catalog/sub/B.CSV", 3), ("legacy/old.csv", 1)]


def test_large_files_are_split_where_records_allow_it(spark, tree):
    line = 's{0},Movie,"say ""{0}"", ok",,,"A, B",,2021,80 min,Dramas,plain,PG\n'
    _write(tree, "catalog/large.csv", HEADER + "\n" + "\n".join(line.format(i) for i in range(400)))
    _write(tree, "catalog/spanning.csv", HEADER + "\n" + "".join(line.format(i) for i in range(400)) + 's9,Movie,"a\nb"\n \n')
    expected = sorted(map(repr, fs.scan_csv_tree(spark, tree).collect()))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        large = [p for p in fs.catalog_file_paths(spark, tree) if "large" in p or "spanning" in p]
        assert [p.split("/")[-1] for p in fs.files_to_read_whole(spark, large)] == ["spanning.csv"]
        found = fs.scan_csv_tree(spark, tree)
        assert sorted(map(repr, found.collect())) == expected
        assert found.where("source_file = 'catalog/large.csv'").rdd.getNumPartitions() > 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_report_scans_each_header_once(spark, tree):
    for i in range(6):
        _write(tree, f"more/f {i}.csv", HEADER + "\n" + "s1,Movie\n" * i)
    paths = [f"{local_path(tree)}/more/f {i}.csv" for i in range(6)]
    report = fs.dataset_report(spark, fs.named_extract(spark, paths))
    assert {r.path: r.records for r in report.collect()} == {p: i for i, p in enumerate(paths)}
    assert report._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1


def test_json_objects_may_repeat_a_field(spark):
    root = new_run_dir(spark, "test-json-repeated")
    # Made-up feed lines: the last value of a repeated field counts, at any depth.
    _write(root, "f.jsonl", '{"show_id":"a","title":"x","title":"y","extra":{"score":1,"score":2.50}}\n'
           '{"show_id":"b","title":"x","title":null}\n{"title":1,"title":2} {}\n')
    rows = sorted(fs.read_feed_json(spark, root).collect(), key=lambda r: r.show_id or "")
    assert rows[0]._corrupt_record == '{"title":1,"title":2} {}'
    assert (rows[1].title, rows[1].extra.score, rows[1]._corrupt_record) == ("y", "2.50", None)
    assert (rows[2].show_id, rows[2].title, rows[2]._corrupt_record) == ("b", None, None)
