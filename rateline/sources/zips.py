"""Read delivered zip archives as a table of text lines.

A zip file cannot be split, so each archive is one task: Spark lists and loads the
files (``binaryFile``), and an Arrow-batched Python step opens each archive and emits
its members' lines. Many archives are read in parallel. Members are unpacked line by
line and leave the step in bounded batches, so a large one is never held whole.

Drops that were unpacked before delivery are plain text, which Spark splits between tasks.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rateline.session import file_system, materialize

LINES_SCHEMA = "archive string, member string, line_no bigint, line string"
BATCH_LINES = 50_000


def _archive_lines(batches: Iterator[pd.DataFrame], members: list[str] | None, root: str) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            archive = path.removeprefix(root) if path.startswith(root) else path.rsplit("/", 1)[-1]
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                for info in zf.infolist():
                    if info.is_dir() or (members is not None and info.filename not in members):
                        continue
                    with zf.open(info) as member:
                        lines = io.TextIOWrapper(member, "utf-8", errors="backslashreplace", newline="\n")
                        start = 1
                        for chunk in iter(lambda: list(islice(lines, BATCH_LINES)), []):
                            yield pd.DataFrame({
                                "archive": archive,
                                "member": info.filename,
                                "line_no": range(start, start + len(chunk)),
                                "line": [line.removesuffix("\n") for line in chunk],
                            })
                            start += len(chunk)


def read_zip_archives(spark: SparkSession, path: str, members: list[str] | None = None,
                      glob: str = "*.zip") -> DataFrame:
    """All lines of every archive under ``path``: archive, member, line_no, line.

    An archive is named by its path under ``path``, so equal file names in two folders stay
    apart. Text is decoded as UTF-8 and kept as it is, byte-order marks and carriage returns
    included; bytes that are not UTF-8 appear as ``\\xe9``, so they can be found and fail
    validation where a number is due. ``members`` restricts the output to the named member paths.
    """
    fs, folder = file_system(spark, path)
    root = fs.makeQualified(folder).toString().rstrip("/") + "/"
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    return files.mapInPandas(lambda it: _archive_lines(it, members, root), LINES_SCHEMA)


def read_unpacked_archives(spark: SparkSession, path: str, glob: str = "*.dat") -> DataFrame:
    """All lines of the files ``<drop>/data/<name>`` under ``path``, as if read from ``<drop>.zip``.

    A file may be split between many tasks. Its line numbers come from each line's place in
    its split and the number of lines in the splits before. Spark's text source leaves out a
    byte-order mark at the start of a file; parsing ignores it in any case.
    """
    text = (spark.read.option("lineSep", "\n").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").text(path))
    lines = materialize(text.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"), F.col("value").alias("line")), "unpacked-lines")
    blocks = lines.groupBy("file", "block").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("file").orderBy("block"))
    blocks = blocks.select("file", "block", (upto - F.col("n") - F.col("first") + 1).alias("shift"))
    parts = r"([^/]+)/(data/[^/]+)$"
    return lines.join(blocks, ["file", "block"]).select(
        F.concat(F.regexp_extract("file", parts, 1), F.lit(".zip")).alias("archive"),
        F.regexp_extract("file", parts, 2).alias("member"), (F.col("id") + F.col("shift")).alias("line_no"), "line")
