"""Readers for the service's stored tables, with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RATINGS_SCHEMA = [
    ("userId", "bigint"), ("movieId", "bigint"), ("rating", "double"),
    ("timestamp", "bigint"), ("loaded_at", "timestamp"),
]
MOVIES_SCHEMA = [("movieId", "bigint"), ("title", "string"), ("genres", "string")]
ARCHIVE_LINES_SCHEMA = [
    ("archive", "string"), ("member", "string"), ("line_no", "bigint"), ("line", "string"),
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _typed(df: DataFrame, schema: list[tuple[str, str]]) -> DataFrame:
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind in schema])


def read_ratings_table(spark: SparkSession, path: str) -> DataFrame:
    """Rating events: userId, movieId, rating, timestamp (epoch seconds), loaded_at."""
    return _typed(spark.read.parquet(path), RATINGS_SCHEMA)


def read_movies_table(spark: SparkSession, path: str) -> DataFrame:
    """Movie dimension: movieId, title, genres."""
    return _typed(spark.read.parquet(path), MOVIES_SCHEMA)


def read_archive_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """Text lines of delivered archives: archive, member, line_no, line."""
    return _typed(spark.read.parquet(path), ARCHIVE_LINES_SCHEMA)


class Tables:
    """The three input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    @property
    def ratings_path(self) -> str:
        return table_path(self.data_dir, "ratings")

    @property
    def movies_path(self) -> str:
        return table_path(self.data_dir, "movies")

    @property
    def archive_lines_path(self) -> str:
        return table_path(self.data_dir, "archive_lines")

    def ratings(self) -> DataFrame:
        return read_ratings_table(self.spark, self.ratings_path)

    def movies(self) -> DataFrame:
        return read_movies_table(self.spark, self.movies_path)

    def archive_lines(self) -> DataFrame:
        return read_archive_lines_table(self.spark, self.archive_lines_path)
