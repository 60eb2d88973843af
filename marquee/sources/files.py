"""File listings and CSV / JSON sources over a landing tree.

Listings come from Spark's ``binaryFile`` source with only the path, length
and modification time selected, so no file content is read. Spark's file
sources skip names starting with ``_`` or ``.`` when they list a folder.
"""

from __future__ import annotations

import functools
import logging
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from marquee.functions.columns import is_blank
from marquee.functions.feed import is_json_object_line
from marquee.sources.lines import csv_from_lines, read_lines

log = logging.getLogger(__name__)

# The header line of a catalog delivery file.
CATALOG_HEADER = ("show_id,type,title,director,cast,country,date_added,release_year,"
                  "duration,listed_in,description,rating")

CSV_NAME = r"(?i)\.csv\z"

# A CSV dialect that round-trips every string exactly: all fields quoted,
# doubled quotes, white space kept, and NULL written as \N so that it stays
# apart from the empty string. Use the same options to write and to read.
EXACT_CSV_OPTIONS = {
    "header": True, "quoteAll": True, "escape": '"', "multiLine": True,
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "nullValue": "\\N",
}


def list_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """(path, length, modified) of every file under ``root``, recursively."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).select(
        "path", "length", F.col("modificationTime").alias("modified"))


def file_name(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def is_catalog_csv(path: Column, folder: str = "catalog") -> Column:
    """A path under a folder named ``folder`` whose file name ends in .csv in
    any case and does not start with '_' or '.'."""
    name = file_name(path)
    return (F.concat(F.lit("/"), path).contains(f"/{folder}/") & name.rlike(CSV_NAME)
            & ~name.startswith("_") & ~name.startswith("."))


def select_catalog_files(listing: DataFrame, folder: str = "catalog") -> DataFrame:
    """Non-empty catalog CSV files of a listing (path, length, modified)."""
    return listing.where(is_catalog_csv(F.col("path"), folder) & (F.col("length") > 0))


def landing_manifest(listing: DataFrame, folder: str = "catalog") -> DataFrame:
    """The files a landing run picks up, with the stem (name up to its first
    dot) that names the table each one lands in."""
    return select_catalog_files(listing, folder).select(
        "path", F.substring_index(file_name(F.col("path")), ".", 1).alias("stem"),
        "length", "modified")


def file_name_clashes(listing: DataFrame) -> DataFrame:
    """Files that would overwrite each other if each landing root (the first
    two path segments) were flattened into one folder."""
    parts = F.split("path", "/")
    return (
        listing.select(F.concat_ws("/", F.slice(parts, 1, 2)).alias("root"),
                       F.element_at(parts, -1).alias("name"), "path")
        .groupBy("root", "name")
        .agg(F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_list("path")).alias("paths"))
        .where(F.col("copies") >= 2)
    )


def relative_path(file_path: Column, root: str) -> Column:
    """The part of a file URI after ``root`` (given with or without scheme),
    with escaped characters as they are in the file's name."""
    file_path = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    root_path = root.split(":", 1)[1] if root.startswith("file:") else root
    root_path = "/" + root_path.lstrip("/")
    return F.regexp_extract(file_path, r"^.*?\Q" + root_path.rstrip("/") + r"\E/(.*)$", 1)


def _decoded(uri: str) -> Column:
    """A file URI with escaped characters as they are in the file's name."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _without_scheme(path: str) -> str:
    return re.sub(r"\Afile:/*", "/", path)


def _after_root(path: Column, root: str) -> Column:
    """The part of a listed path after ``root``; listings don't escape names."""
    folder = _without_scheme(root).rstrip("/")
    return F.substring(path, F.instr(path, F.lit(folder + "/")) + len(folder) + 1, F.length(path))


def read_csv(spark: SparkSession, paths, multiline: bool = False, **options) -> DataFrame:
    """Header CSV with every column a string. ``multiline`` reads quoted
    fields that span lines and doubled quotes inside quotes, at the cost of
    reading each file in one task."""
    opts = {"header": True, "inferSchema": False}
    if multiline:
        opts.update(multiLine=True, escape='"')
    opts.update(options)
    return spark.read.options(**opts).csv(paths)


def catalog_files(spark: SparkSession, root: str, folder: str = "catalog") -> dict[str, int]:
    """Paths of the non-empty catalog CSV files under ``root``, with their lengths.

    The list is file metadata (one entry per file), gathered the same way
    Spark's own file index lists a folder before planning a scan.
    """
    listing = list_files(spark, root, "*.[cC][sS][vV]").select(
        F.col("path").alias("full"), _after_root(F.col("path"), root).alias("path"), "length")
    return {r.full: r.length for r in
            select_catalog_files(listing, folder).select("full", "length").orderBy("full").collect()}


def catalog_file_paths(spark: SparkSession, root: str, folder: str = "catalog") -> list[str]:
    """Paths of the non-empty catalog CSV files under ``root``."""
    return list(catalog_files(spark, root, folder))


def split_bytes(spark: SparkSession) -> int:
    """The size up to which Spark reads a file in one task."""
    size, unit = re.fullmatch(r"([0-9]+) *([kmgt]?)b?", spark.conf.get("spark.sql.files.maxPartitionBytes").lower()).groups()
    return int(size) * 1024 ** " kmgt".index(unit or " ")


def files_to_read_whole(spark: SparkSession, paths: list[str]) -> set[str]:
    """Those of ``paths`` whose records may span lines.

    A quoted field goes on in the next line only where a line holds an odd
    number of quotes, and that is seen in any part of a file. Lines of white space also
    count, since they are records of a file read whole and none of one read by lines.
    """
    lines = spark.read.text(paths).select(F.col("_metadata.file_path").alias("uri"), "value")
    found = (lines.where((F.regexp_count("value", F.lit('"')) % 2 == 1) | F.col("value").rlike(r"\A[\x00-\x20]+\z"))
             .select(_decoded("uri").alias("path")).distinct())
    whole = {_without_scheme(r.path) for r in found.collect()}
    return {p for p in paths if _without_scheme(p) in whole}


def quoted_csv_scans(spark: SparkSession, files: dict[str, int]) -> list[DataFrame]:
    """``read_csv`` with ``multiline`` over files (path and length) of one header, with
    equal rows, in up to two scans: files above the split size whose
    records each stand in one line are split over several tasks."""
    large = [p for p, length in files.items() if length > split_bytes(spark)]
    by_lines = set(large) - files_to_read_whole(spark, large) if large else set()
    parts = [(True, [p for p in files if p not in by_lines]), (False, sorted(by_lines))]
    return [read_csv(spark, paths, multiline=whole, escape='"', enforceSchema=False) for whole, paths in parts if paths]


def delivery_days(spark: SparkSession, root: str, folder: str = "catalog") -> dict[str, list[str]]:
    """The catalog files below ``folder``/yyyy/MM/dd, relative to ``root``, by
    day (yyyyMMdd) in date order. File metadata only, like the other listings."""
    path = _after_root(F.col("path"), root)
    day = F.regexp_replace(F.regexp_extract(path, rf"(?:^|/)\Q{folder}\E/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/", 1), "/", "")
    found = select_catalog_files(list_files(spark, root, "*.[cC][sS][vV]")
                                 .select(path.alias("path"), day.alias("day"), "length"), folder)
    days: dict[str, list[str]] = {}
    for row in found.where("day <> ''").select("day", "path").orderBy("day", "path").collect():
        days.setdefault(row.day, []).append(row.path)
    return days


def csv_manifest(spark: SparkSession, root: str) -> DataFrame:
    """(path relative to ``root``, stem, length, modified) of every non-empty
    CSV file in any folder whose name doesn't start with '_' or '.'."""
    listing = list_files(spark, root, "*.[cC][sS][vV]")
    return listing.where("length > 0").select(
        _after_root(F.col("path"), root).alias("path"),
        F.substring_index(file_name(F.col("path")), ".", 1).alias("stem"), "length", "modified")


def read_landed(spark: SparkSession, dest: str, columns: list[str]) -> DataFrame:
    """The tables that ``land_dataset`` wrote, with each row's stem; all text."""
    schema = StructType([StructField(c, StringType()) for c in [*columns, "stem"]])
    return spark.read.schema(schema).parquet(dest).select("stem", *columns)


def scan_csv_tree(spark: SparkSession, root: str, folder: str = "catalog",
                  multiline: bool = True) -> DataFrame:
    """Every catalog CSV file under ``root`` as one table, with each row's
    source file relative to ``root``.

    All files must have the same header line, letter case included; the scan
    fails otherwise. Large files are read by several tasks where their
    records allow it (see ``quoted_csv_scans``).
    """
    files = catalog_files(spark, root, folder)
    if not files:
        raise FileNotFoundError(f"no catalog CSV files under {root}")
    headers = [r.line for r in read_lines(spark, list(files), max_lines=1).select("line").distinct().limit(2).collect()]
    if len(headers) > 1:
        raise ValueError(f"catalog CSV files under {root} have different headers: {headers}")
    scans = quoted_csv_scans(spark, files) if multiline else [read_csv(spark, list(files), enforceSchema=False)]
    return functools.reduce(DataFrame.unionByName, (
        df.select(*df.columns, relative_path(F.col("_metadata.file_path"), root).alias("source_file")) for df in scans))


def header_mismatches(spark: SparkSession, root: str, paths: list[str],
                      expected: str = CATALOG_HEADER) -> DataFrame:
    """(path, header) of files under ``root`` whose first line is not the
    expected header; ``paths`` are relative to ``root``. Only the first line
    of each file is read, in parallel tasks; an empty file has a NULL header."""
    prefix = f"{root.rstrip('/')}/"
    heads = read_lines(spark, [prefix + p for p in paths], max_lines=1).select(
        F.substring(F.col("path"), len(prefix) + 1, 1 << 20).alias("path"),
        F.col("line").alias("header"))
    wanted = spark.createDataFrame([(p,) for p in paths], "path string")
    return (wanted.join(heads, "path", "left")
            .where(~F.coalesce(F.col("header") == expected, F.lit(False))))


def load_checked_catalog(spark: SparkSession, root: str, paths: list[str],
                         expected: str = CATALOG_HEADER) -> tuple[DataFrame, DataFrame]:
    """Read the catalog files under ``root`` whose header is the expected one
    (multi-line CSV, all strings, with each row's source file) and set the
    others aside. Returns (rows, quarantined files with their headers)."""
    bad = header_mismatches(spark, root, paths, expected)
    rejected = {r.path for r in bad.select("path").collect()}
    # Spark's reader doesn't see these files, so they are set aside too.
    hidden = [p for p in paths if _is_hidden(p) and p not in rejected]
    if hidden:
        bad = bad.unionByName(spark.createDataFrame([(p, expected) for p in hidden], "path string, header string"))
        rejected.update(hidden)
    good = [f"{root.rstrip('/')}/{p}" for p in paths if p not in rejected]
    if not good:
        raise FileNotFoundError(f"no catalog file under {root} has the expected header")
    rows = read_csv(spark, good, multiline=True, enforceSchema=False)
    rows = rows.select(*rows.columns, relative_path(F.col("_metadata.file_path"), root)
                       .alias("source_file"))
    return rows, bad


def _is_hidden(path: str) -> bool:
    return path.rstrip("/").split("/")[-1].startswith(("_", "."))


def _numbered(names: list[str]) -> list[str]:
    """The names, with a number after those that occur before, whatever their
    letter case."""
    seen: set[str] = set()
    out = []
    for name in names:
        fresh, n = name, 1
        while fresh.lower() in seen:
            n += 1
            fresh = f"{name}_{n}"
        seen.add(fresh.lower())
        out.append(fresh)
    return out


def named_extract(spark: SparkSession, paths: list[str],
                  skip_unreadable: bool = True) -> dict[str, tuple[str, DataFrame]]:
    """Read CSV inputs into datasets named by file stem (the file name up to
    its first dot). A later input with the same name replaces an earlier one;
    a missing or empty input is logged and skipped. Header names that occur
    before in the line get a number: ``id, id`` becomes ``id, id_2``.

    The header lines of all inputs are read in one distributed pass and turned
    into explicit string schemas, so defining the datasets starts no job per
    file. With ``skip_unreadable`` off, a missing input raises instead.
    """
    heads = {r.path: r.line for r in read_lines(spark, paths, max_lines=1).collect()}
    datasets: dict[str, tuple[str, DataFrame]] = {}
    for path in paths:
        name = path.rstrip("/").split("/")[-1].split(".")[0]
        header = heads.get(path)
        if header is None:
            if not skip_unreadable:
                raise FileNotFoundError(f"no readable header line in {path}")
            log.warning("skipping %s: no readable header line", path)
            continue
        datasets[name] = (path, _read_layout(spark, [path], _numbered(header.split(","))))
    return datasets


def _read_layout(spark: SparkSession, paths: list[str], columns: list[str]) -> DataFrame:
    """Files of one header, one record per line. Spark doesn't see files whose
    names start with '_' or '.', so those are read line by line."""
    if _is_hidden(paths[0]):
        return csv_from_lines(read_lines(spark, paths), columns)
    return spark.read.schema(StructType([StructField(c, StringType()) for c in columns])).options(header=True).csv(paths)


def dataset_report(spark: SparkSession, datasets: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """(name, path, records) for each kept dataset, counted by Spark in one
    scan for each header, however many files have it."""
    schema = "name string, path string"
    if not datasets:
        return spark.createDataFrame([], f"{schema}, records long")
    layouts: dict[tuple, list[str]] = {}
    for path, df in datasets.values():
        layouts.setdefault((_is_hidden(path), *df.columns), []).append(path)
    counts = []
    for (hidden, *columns), paths in layouts.items():
        if hidden:
            read = read_lines(spark, paths).where((F.col("line_no") > 1) & ~is_blank("line")).select("path")
        else:
            read = _read_layout(spark, paths, columns).select(_decoded("_metadata.file_path").alias("path"))
        counts.append(read.groupBy("path").agg(F.count(F.lit(1)).alias("found")))
    found = functools.reduce(DataFrame.unionByName, counts).select(
        F.regexp_replace("path", "^file:/*", "/").alias("at"), "found")
    kept = spark.createDataFrame([(name, path, _without_scheme(path)) for name, (path, _) in datasets.items()],
                                 f"{schema}, at string")
    return kept.join(found, "at", "left").select("name", "path", F.coalesce("found", F.lit(0)).alias("records"))


def land_dataset(spark: SparkSession, manifest: DataFrame, root: str, dest: str,
                 manifest_only: bool = False) -> DataFrame:
    """Land each stem's files as one Parquet table ``dest/stem=<stem>``.

    The manifest (path relative to ``root``, stem, length, modified) is
    returned either way; with ``manifest_only`` nothing is written. All files
    are written by one job partitioned by stem (see ``delivered_rows``), so files
    of one stem land together whatever their headers. Landing again replaces
    the stems it lands and leaves other stems as they are; ``land_new_files`` adds to
    them instead. Source files are only read, never moved.
    """
    if manifest_only:
        return manifest
    prefix = f"{root.rstrip('/')}/"
    landed = delivered_rows(spark, {prefix + r.path: r.length for r in manifest.select("path", "length").collect()})
    if landed is not None:
        (landed.drop(LANDED_FROM).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("stem").parquet(dest))
    return manifest


# The column of a landed row that names its file.
LANDED_FROM = "_landed_from"


def delivered_rows(spark: SparkSession, files: dict[str, int]) -> DataFrame | None:
    """The records of CSV files (path and length) with any headers, joined by column name, with NULL
    for what a file lacks, each with its file's stem and path. The header lines are read in one distributed
    pass, and files that share a header by the same scans. None without records."""
    heads = {r.path: r.line for r in read_lines(spark, list(files), max_lines=1).collect()}
    layouts: dict[str, dict[str, int]] = {}
    for path in sorted(files):
        if path in heads:
            layouts.setdefault(heads[path], {})[path] = files[path]
    path = _decoded("_metadata.file_path")
    parts = [df.select(*df.columns, F.substring_index(file_name(path), ".", 1).alias("stem"), path.alias(LANDED_FROM))
             for layout in layouts.values() for df in quoted_csv_scans(spark, layout)]
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts) if parts else None


def land_new_files(spark: SparkSession, root: str, dest: str) -> DataFrame:
    """Land the CSV files under ``root`` that no earlier run has landed.

    Spark's file stream finds them, and its checkpoint remembers them by path; a file
    that is written again under its old path counts as landed. Each run's files are one batch, written to
    ``dest/tables/stem=<stem>/batch=<n>`` and listed in ``dest/files``. A run that
    stops half-way is repeated by the next one: its batch holds the same files
    and replaces what was written, so none is lost and none lands twice. Source files
    are only read. Empty files and names that start with '_' or '.' don't land.

    Returns ``landed_files``. ``dest`` belongs to one ``root`` and is written by one run at a time.
    """
    def land(batch: DataFrame, number: int) -> None:
        files = {r.path: r.length for r in batch.where("length > 0").collect()}
        rows = delivered_rows(spark, files)
        if rows is not None:
            (rows.withColumn(LANDED_FROM, _after_root(F.regexp_replace(LANDED_FROM, "^file:/*", "/"), root))
             .withColumn("batch", F.lit(number)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("stem", "batch").parquet(f"{dest}/tables"))
        listed = spark.createDataFrame([(f,) for f in files], "path string").select(
            _after_root(F.col("path"), root).alias("path"),
            F.substring_index(file_name(F.col("path")), ".", 1).alias("stem"))
        listed.write.mode("overwrite").parquet(f"{dest}/files/batch={number}")

    found = (spark.readStream.format("binaryFile")
             .schema("path string, modificationTime timestamp, length long, content binary").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.[cC][sS][vV]").option("maxFileAge", "36500d")  # however late a file comes
             .load(root).select("path", "length"))
    (found.writeStream.foreachBatch(land).option("checkpointLocation", f"{dest}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return landed_files(spark, dest)


def landed_files(spark: SparkSession, dest: str) -> DataFrame:
    """(path, stem, run, records) of every file that ``land_new_files`` landed in ``dest``: the path
    below the root, the run that landed it, from 1, and its records in the landed tables."""
    files = spark.read.schema("path string, stem string, batch int").parquet(f"{dest}/files")
    rows = spark.read.schema(f"{LANDED_FROM} string, stem string, batch int").parquet(f"{dest}/tables")
    records = rows.groupBy(F.col(LANDED_FROM).alias("path")).agg(F.count(F.lit(1)).alias("records"))
    return files.join(records, "path", "left").select(
        "path", "stem", (F.col("batch") + 1).alias("run"), F.coalesce("records", F.lit(0)).alias("records"))


# Schema of a change-feed line read by the JSON source. Text fields keep JSON
# numbers as written; arrays keep their order.
FEED_JSON_SCHEMA = StructType([
    StructField("_corrupt_record", StringType()),
    StructField("country", StringType()),
    StructField("duration", StringType()),
    StructField("extra", StructType([
        StructField("score", StringType()),
        StructField("tags", ArrayType(StringType())),
    ])),
    StructField("genres", ArrayType(StringType())),
    StructField("op", StringType()),
    StructField("rating", StringType()),
    StructField("release_year", StringType()),
    StructField("show_id", StringType()),
    StructField("title", StringType()),
    StructField("type", StringType()),
    StructField("updated_at", StringType()),
])


def read_json(spark: SparkSession, paths, schema: StructType | None = None) -> DataFrame:
    """Line-delimited JSON. Without a schema, Spark infers one in a first pass
    over the data (give a schema to skip that pass); lines that do not parse
    keep their text in ``_corrupt_record``."""
    reader = spark.read.option("mode", "PERMISSIVE").option(
        "columnNameOfCorruptRecord", "_corrupt_record")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(paths)


# What stands before a JSON number (no digits outside strings), and the number.
JSON_NUMBER = (r'\G((?:[^"\-0-9]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
               r'(-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)')


def read_feed_json(spark: SparkSession, paths, schema: StructType = FEED_JSON_SCHEMA,
                   recursive: bool = False) -> DataFrame:
    """Line-delimited JSON with a declared schema of text fields. Blank lines
    give no row; a line that is not exactly one JSON object keeps its text in
    ``_corrupt_record`` with every other field NULL. Numbers are put in quotes
    before parsing, so they stay as written ('9.50' stays '9.50')."""
    lines = (spark.read.option("recursiveFileLookup", str(recursive).lower()).text(paths)
             .where(~is_blank("value")))
    fields = StructType([f for f in schema if f.name != "_corrupt_record"])
    whole = F.coalesce(is_json_object_line(F.col("value")), F.lit(False))
    quoted = F.regexp_replace("value", JSON_NUMBER, '$1"$2"')
    return (lines.select(F.when(~whole, F.col("value")).alias("_corrupt_record"),
                         F.from_json(F.when(whole, quoted), fields).alias("_record"))
            .select("_corrupt_record", "_record.*").select(*schema.names))
