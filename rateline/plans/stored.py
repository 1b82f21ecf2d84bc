"""Stored tables that change in parts.

A table's rows are dealt to a fixed number of buckets by their keys. A merge reads and
rewrites only the buckets that it brings rows for; all other files stay as they are. What
belongs to the present tables is listed in one small version file, written last. A merge
that stops half way therefore leaves the old version, readers never see a mixture, and all
tables of a folder change together. One writer may work on a folder at a time. Nothing is
ever deleted; older versions stay readable until the owner of the folder removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rateline.plans.workspace import read_text
from rateline.session import file_system

BUCKET = "_bucket"
BUCKET_BYTES = 16 * 2**20


def buckets_for(size: int) -> int:
    """Buckets for rows that come from files of so many bytes, so that each fits one task's memory."""
    return max(32, -(-size // BUCKET_BYTES))


class StoredTables:
    """The tables of one folder, as its latest version lists them, with changes that are not published yet.

    ``tables`` maps a name to its schema and its parts: the folder of a part, and for a
    keyed table also its bucket.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.number, self.tables = 0, {}
        fs, folder = file_system(spark, f"{self.root}/versions")
        if fs.exists(folder):
            for path in sorted(str(s.getPath().toString()) for s in fs.listStatus(folder)):
                self.number = int(path.rsplit("/", 1)[-1].removesuffix(".json"))
                text = read_text(spark, *file_system(spark, path))
                if text.endswith("}\n"):
                    self.tables = json.loads(text)

    def publish(self) -> None:
        """Make the changes the present version."""
        self.number += 1
        fs, path = file_system(self.spark, f"{self.root}/versions/{self.number:09}.json")
        out = fs.create(path, False)
        out.write(bytearray(f"{json.dumps(self.tables)}\n".encode()))
        out.close()

    def branch(self, root: str) -> StoredTables:
        """A folder that starts with the present tables, without copying them, and changes on its own."""
        other = StoredTables(self.spark, root)
        other.tables = json.loads(json.dumps(self.tables))
        return other

    def parts(self, name: str) -> dict[str, str]:
        """The folder of each bucket, or of each part of a table without keys."""
        return dict(self.tables.get(name, {}).get("parts", {}))

    def read(self, name: str, schema: StructType | None = None, buckets: list[str] | None = None) -> DataFrame:
        """The table's rows; none, in the given schema, if there is no such table yet."""
        if name in self.tables:
            schema = StructType.fromJson(self.tables[name]["schema"])
        folders = [folder for bucket, folder in self.parts(name).items() if buckets is None or bucket in buckets]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def append(self, name: str, rows: DataFrame) -> None:
        """Add rows to a table without keys."""
        folder = f"{self.root}/{name}/{uuid.uuid4().hex}"
        rows.write.parquet(folder)
        table = self.tables.setdefault(name, {"schema": rows.schema.jsonValue(), "parts": {}})
        table["parts"][folder.rsplit("/", 1)[-1]] = folder

    def compact(self, name: str) -> None:
        """Write a table without keys as one part."""
        if len(self.parts(name)) > 1:
            rows = self.read(name)
            self.tables.pop(name)
            self.append(name, rows)

    def merge(self, name: str, rows: DataFrame, keys: list[str], combine: Callable[[DataFrame, DataFrame], DataFrame],
              buckets: int = 32) -> list[str]:
        """Merge rows into a keyed table and return the buckets that this rewrites.

        ``rows`` has one row per key. ``combine`` gets the stored and the new rows of the
        buckets that have both, and returns what they hold from now on. Rows merged into a
        table with rows are read twice, so pass a written table. The number of buckets is
        settled by the first merge; choose it so that a bucket fits one task.
        """
        table = self.tables.get(name, {"schema": rows.schema.jsonValue(), "buckets": buckets, "parts": {}})
        bucket = F.pmod(F.xxhash64(*keys), F.lit(table["buckets"])).cast("int")
        columns = StructType.fromJson(table["schema"]).names
        held = rows.select(*columns)
        if table["parts"]:
            touched = [str(r[0]) for r in rows.select(bucket).distinct().collect()]
            held = combine(self.read(name, buckets=touched), held).select(*columns)
        written, _ = self._write(name, held.withColumn(BUCKET, bucket).repartition(BUCKET))
        table["parts"].update(written)
        self.tables[name] = table
        return sorted(written)

    def compare(self, name: str, rows: DataFrame, keys: list[str], combine: Callable[[DataFrame, list[str]], DataFrame],
                changed: Column) -> tuple[DataFrame, DataFrame, bool]:
        """Merge rows into a keyed table. Returns what became of the keys in the buckets that the rows reach,
        the stored rows of all other buckets, and whether the table changes.

        ``combine`` gets the stored rows and the new ones in one table, and the columns by which it has to
        group them. Its result holds the table's columns and may hold more, which are for the caller. Only
        buckets with a row for which ``changed`` holds replace stored ones. Stored rows are shuffled and
        written once for both the table and the answer. ``rows`` are read twice, so pass a written table.
        """
        table = self.tables[name]
        bucket = F.pmod(F.xxhash64(*keys), F.lit(table["buckets"])).cast("int")
        reached = [str(r[0]) for r in rows.select(bucket).distinct().collect()]
        both = self.read(name, StructType.fromJson(table["schema"]), reached).unionByName(rows, allowMissingColumns=True)
        combined = combine(both.withColumn(BUCKET, bucket).repartition(BUCKET), [BUCKET, *keys])
        written, folder = self._write(name, combined)
        found = self.spark.read.schema(combined.schema).parquet(folder)
        changes = [str(r[0]) for r in found.where(changed).select(BUCKET).distinct().collect()]
        table["parts"].update({b: written[b] for b in changes})
        kept = [b for b in self.parts(name) if b not in reached]
        return found.drop(BUCKET), self.read(name, buckets=kept), bool(changes)

    def _write(self, name: str, rows: DataFrame) -> tuple[dict[str, str], str]:
        """Write rows that are dealt by their bucket. Returns the folder of each bucket and the one of all."""
        folder = f"{self.root}/{name}/{uuid.uuid4().hex}"
        rows.write.partitionBy(BUCKET).parquet(folder)
        fs, path = file_system(self.spark, folder)
        names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
        return {part.rsplit("=", 1)[1]: f"{folder}/{part}" for part in names}, folder
