"""Read text files as (path, line_no, line) rows inside Spark tasks.

Spark's file sources never read a file whose name starts with '_' or '.',
even when it is named explicitly, and the text source reads whole files even
when only a header is wanted. This reader distributes a list of file paths
over tasks; each task opens its files through ``pyarrow.fs`` (local, HDFS or
object storage URIs) and reads them, or only their first lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINES_SCHEMA = "path string, line_no long, line string"


def filesystem_for(uri: str):
    """(pyarrow filesystem, path) for a local path, ``file:`` URI or any URI
    pyarrow understands (HDFS, object stores)."""
    from pyarrow import fs

    if uri.startswith("file:"):
        local = uri[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return fs.LocalFileSystem(), local
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def iter_lines(uri: str, max_lines: int | None = None, chunk: int = 1 << 23,
               batch: int = 100_000):
    """Lists of up to ``batch`` lines of a file, read ``chunk`` bytes at a
    time, so memory stays bounded whatever the file size. Lines are UTF-8
    text without their line break (a trailing carriage return is dropped);
    with ``max_lines`` set, reading stops after that many lines."""
    filesystem, path = filesystem_for(uri)
    out: list[str] = []
    seen = 0
    rest = b""
    with filesystem.open_input_stream(path) as f:
        while True:
            data = f.read(chunk)
            if not data:
                break
            parts = (rest + data).split(b"\n")
            rest = parts.pop()
            for raw in parts:
                out.append(_decode(raw))
                seen += 1
                if max_lines is not None and seen >= max_lines:
                    yield out
                    return
                if len(out) >= batch:
                    yield out
                    out = []
    if rest:
        # Fewer than max_lines were seen, so the unterminated last line fits.
        out.append(_decode(rest))
    if out:
        yield out


def _decode(raw: bytes) -> str:
    text = raw.decode("utf-8", errors="replace")
    return text[:-1] if text.endswith("\r") else text


def read_lines(spark: SparkSession, paths: list[str], max_lines: int | None = None,
               partitions: int | None = None) -> DataFrame:
    """Every line (or the first ``max_lines``) of each file, numbered from 1.

    A file is read by one task; the files are spread over ``partitions``
    tasks (default: one per file, capped by the default parallelism).
    """
    if not paths:
        return spark.createDataFrame([], LINES_SCHEMA)
    n = partitions or max(1, min(len(paths), spark.sparkContext.defaultParallelism))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri in batch["path"]:
                first = 1
                try:
                    for lines in iter_lines(uri, max_lines):
                        yield pd.DataFrame({"path": [uri] * len(lines),
                                            "line_no": list(range(first, first + len(lines))),
                                            "line": lines})
                        first += len(lines)
                except (FileNotFoundError, IsADirectoryError):
                    continue  # a missing input gives no lines; callers decide

    listed = spark.createDataFrame([(p,) for p in paths], "path string").repartition(n, "path")
    return listed.mapInPandas(read, LINES_SCHEMA)


def csv_from_lines(lines: DataFrame, header: list[str]) -> DataFrame:
    """Rows of a one-record-per-line CSV file from its lines: the first line
    is the header, blank lines give no row, every column is a string."""
    schema = ", ".join(f"`{c}` string" for c in header)
    body = lines.where((F.col("line_no") > 1) & ~F.col("line").rlike(r"^\s*$"))
    return body.select(F.from_csv("line", schema).alias("r")).select("r.*")
