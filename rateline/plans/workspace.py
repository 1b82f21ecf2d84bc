"""Named, restartable tables written by the jobs.

A workspace is a folder (by default under the session's checkpoint folder) in which
each stage of a job writes one Parquet table. A stage whose table is complete is read
back instead of recomputed, so a job that stopped half way resumes where it was, and
the written tables cut the lineage that chained stages would otherwise grow.
The default folder name is derived from the input files (names, sizes, modification
times), the job parameters and the library's source, so changed inputs or code never
reuse stale tables. Nothing is ever deleted.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable
from functools import lru_cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rateline.session import checkpoint_dir, file_system

SCHEMA_FILE = "_schema.json"


class Workspace:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_inputs(cls, spark: SparkSession, inputs: Iterable[str], params: dict | None = None,
                   root: str | None = None) -> Workspace:
        """Workspace keyed by the given input paths and parameters."""
        if root is None:
            key = fingerprint(spark, inputs, params or {})
            root = f"{checkpoint_dir(spark)}/rateline/{key}"
        return cls(spark, root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def complete(self, name: str) -> tuple[str, StructType] | None:
        """Folder and schema of the stage's complete copy, or None."""
        fs, stage = file_system(self.spark, self.path(name))
        if fs.exists(stage):
            for copy in sorted(s.getPath().toString() for s in fs.listStatus(stage)):
                _, schema = file_system(self.spark, f"{copy}/{SCHEMA_FILE}")
                if fs.exists(schema):
                    text = read_text(self.spark, fs, schema)
                    if text.endswith("}"):
                        return copy, StructType.fromJson(json.loads(text))
        return None

    def table(self, name: str, build: Callable[[], DataFrame],
              partition_by: list[str] | None = None, values: list[str] | None = None) -> DataFrame:
        """Read stage ``name``, building and writing it first when it is not complete.

        Each run writes to a folder of its own and nothing is renamed. The small schema
        file comes last and marks the copy as complete, so a stop at any point, or two
        runs at once, leave either a whole copy or none. It also lets a table without
        rows be read.
        """
        if not self.complete(name):
            df, copy = build(), f"{self.path(name)}/copy-{uuid.uuid4().hex}"
            if values:
                for value in values:
                    rows = df.where(F.col(partition_by[0]) == value).drop(partition_by[0])
                    rows.write.mode("errorifexists").parquet(f"{copy}/{partition_by[0]}={value}")
            else:
                df.write.mode("errorifexists").partitionBy(*partition_by or []).parquet(copy)
            fs, schema = file_system(self.spark, f"{copy}/{SCHEMA_FILE}")
            out = fs.create(schema, False)
            out.write(bytearray(df.schema.json().encode()))
            out.close()
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """The complete table of stage ``name``; an error if there is none."""
        found = self.complete(name)
        if not found:
            raise FileNotFoundError(f"no complete table in {self.path(name)}")
        copy, schema = found
        return self.spark.read.schema(schema).parquet(copy)


def read_text(spark: SparkSession, fs, path) -> str:
    stream = fs.open(path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


@lru_cache
def code_version() -> str:
    """Digest of this library's source, so tables written by other code are never reused."""
    digest = hashlib.sha1()
    root = Path(__file__).resolve().parents[1]
    for path in sorted(root.rglob("*.py")):
        digest.update(path.relative_to(root).as_posix().encode())
        digest.update(path.read_bytes())
    return digest.hexdigest()[:12]


def fingerprint(spark: SparkSession, inputs: Iterable[str], params: dict) -> str:
    """Short digest of the input files' names, sizes and times, the parameters and the code."""
    digest = hashlib.sha1()
    digest.update(json.dumps(params, sort_keys=True, default=str).encode())
    digest.update(code_version().encode())
    for path in sorted(inputs):
        fs, p = file_system(spark, path)
        qualified = fs.makeQualified(p).toString()
        digest.update(qualified.encode())
        if not fs.exists(p):
            continue
        files = fs.listFiles(p, True)
        entries = []
        while files.hasNext():
            status = files.next()
            entries.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
        for entry in sorted(entries):
            digest.update(entry.encode())
    return digest.hexdigest()[:16]
