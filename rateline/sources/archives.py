"""Parsing, validation and loading of the lines of delivered data drops.

Input is a table of lines (archive, member, line_no, line), as stored or as read from
zip files by :mod:`rateline.sources.zips`. Ratings lines are
``userId::movieId::rating::timestamp``; movie lines are ``movieId::title::genres``,
whose title may itself contain ``::``. All parsing is column expressions; nothing
runs per row in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateline.functions import columns as C

RATINGS_MEMBER = "data/ratings.dat"
MOVIES_MEMBER = "data/movies.dat"
README_MEMBER = "data/README.txt"
LINE_KEY = ["archive", "line_no"]

# The README sentence that declares a drop's record counts.
DECLARED_COUNTS = r"^This drop holds ([0-9]+) rating records and ([0-9]+) movie records\.\z"


def member_lines(lines: DataFrame, member: str = RATINGS_MEMBER) -> DataFrame:
    """Lines of one member (exact name) in every archive, text unchanged."""
    return lines.where(F.col("member") == F.lit(member)).select("archive", "line_no", "line")


def strip_bom_and_cr(line: str | Column) -> Column:
    """Remove one leading U+FEFF and one trailing carriage return."""
    no_bom = F.regexp_replace(C.col(line), "^\ufeff", "")
    return F.regexp_replace(no_bom, "\r\\z", "")


def prepare_rating_line(line: str | Column) -> Column:
    return C.trim_chars(strip_bom_and_cr(line), " \t")


def _rating_fields(lines: DataFrame) -> DataFrame:
    prepared = prepare_rating_line("line")
    fields = F.split(prepared, "::", -1)
    return lines.select("*", prepared.alias("_prepared"), fields.alias("_fields"))


def _parsed_rating_columns() -> list[Column]:
    f = F.col("_fields")
    return [
        C.parse_long(C.trim_chars(F.get(f, 0), " ")).alias("userId"),
        C.parse_long(C.trim_chars(F.get(f, 1), " ")).alias("movieId"),
        C.parse_decimal(C.trim_chars(F.get(f, 2), " ")).alias("rating"),
        C.parse_long(C.trim_chars(F.get(f, 3), " ")).alias("timestamp"),
    ]


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Typed rows of ratings lines that split into exactly four fields.

    Bad numbers become null and the row stays; no range check is made.
    """
    member = _rating_fields(member_lines(lines, RATINGS_MEMBER))
    ok = (F.col("_prepared") != F.lit("")) & (F.size("_fields") == 4)
    return member.where(ok).select("archive", "line_no", *_parsed_rating_columns())


def rating_line_reason() -> Column:
    """First reason a prepared ratings line yields no valid row, or null."""
    any_null = (F.col("userId").isNull() | F.col("movieId").isNull()
                | F.col("rating").isNull() | F.col("timestamp").isNull())
    out_of_range = ~C.is_valid_rating("rating") | (F.col("timestamp") < F.lit(C.EARLIEST_RATING_TIME))
    return (F.when(F.col("_prepared") == F.lit(""), F.lit("empty"))
            .when(F.size("_fields") != 4, F.lit("field_count"))
            .when(any_null, F.lit("bad_number"))
            .when(out_of_range, F.lit("out_of_range")))


def _rating_lines_with_reason(lines: DataFrame) -> DataFrame:
    member = _rating_fields(lines.where(F.col("member") == F.lit(RATINGS_MEMBER)))
    return member.select("archive", "member", "line_no", "line", *_parsed_rating_columns(),
                         "_prepared", "_fields").withColumn("reason", rating_line_reason())


def split_movie_fields(line: str | Column) -> list[Column]:
    return C.split_fixed(line, "::", 3)


def parse_movie_id(field: str | Column) -> Column:
    """Base-10 integer with optional sign and surrounding blanks; otherwise null."""
    return C.parse_long(C.trim_chars(field, " \t"))


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """One row per movies line: cut at the first two '::' after removing a BOM and CR."""
    member = member_lines(lines, MOVIES_MEMBER)
    f1, f2, f3 = split_movie_fields(strip_bom_and_cr("line"))
    return member.select("archive", "line_no", parse_movie_id(f1).alias("movieId"),
                         f2.alias("title"), f3.alias("genres"))


def movie_line_reason() -> Column:
    prepared = strip_bom_and_cr("line")
    n_delims = F.size(F.split(prepared, "::", 3)) - 1
    return (F.when(prepared == F.lit(""), F.lit("empty"))
            .when(n_delims < 2, F.lit("field_count"))
            .when(F.col("movieId").isNull() | (F.col("movieId") <= 0), F.lit("bad_number"))
            .when(C.trim_chars("title", " \t") == F.lit(""), F.lit("no_title")))


def _movie_lines_with_reason(lines: DataFrame) -> DataFrame:
    member = lines.where(F.col("member") == F.lit(MOVIES_MEMBER))
    f1, f2, f3 = split_movie_fields(strip_bom_and_cr("line"))
    parsed = member.select("archive", "member", "line_no", "line", parse_movie_id(f1).alias("movieId"),
                           f2.alias("title"), f3.alias("genres"))
    return parsed.withColumn("reason", movie_line_reason())


def split_fixed_lines(lines: DataFrame) -> DataFrame:
    """The three raw fields of every movies line, without any trimming."""
    member = member_lines(lines, MOVIES_MEMBER)
    f1, f2, f3 = split_movie_fields("line")
    return member.select("archive", "line_no", f1.alias("field1"), f2.alias("field2"), f3.alias("field3"))


def name_and_cast(fields: DataFrame) -> DataFrame:
    """Name the split fields movieId, title, genres; the id becomes an integer or null."""
    return fields.select("archive", "line_no", parse_movie_id("field1").alias("movieId"),
                         F.col("field2").alias("title"), F.col("field3").alias("genres"))


def replace_delimiter_lines(lines: DataFrame) -> DataFrame:
    """Ratings lines with every '::' replaced by a tab."""
    member = member_lines(lines, RATINGS_MEMBER)
    return member.select("archive", "line_no", C.replace_delimiter("line").alias("line"))


def archive_quarantine(lines: DataFrame) -> DataFrame:
    """Every ratings or movies line that yields no valid row, with the first reason."""
    ratings = _rating_lines_with_reason(lines).select("archive", "member", "line_no", "line", "reason")
    movies = _movie_lines_with_reason(lines).select("archive", "member", "line_no", "line", "reason")
    return ratings.unionByName(movies).where(F.col("reason").isNotNull())


def load_archive_ratings(lines: DataFrame) -> DataFrame:
    """Valid rating rows of all archives, one per distinct (userId, movieId, rating,
    timestamp), named by its first occurrence (smallest archive, then line_no)."""
    valid = _rating_lines_with_reason(lines).where(F.col("reason").isNull())
    first = F.min(F.struct("archive", "line_no")).alias("first")
    return (valid.groupBy("userId", "movieId", "rating", "timestamp")
            .agg(first, F.count(F.lit(1)).alias("n_lines"))
            .select("userId", "movieId", "rating", "timestamp", "first.archive", "first.line_no", "n_lines"))


def archive_movie_winners(lines: DataFrame) -> DataFrame:
    """Per movieId, the valid movies line of the greatest archive, then line_no.

    A line needs only a positive id and a title: one without genres still names its movie.
    """
    titled = C.trim_chars("title") != F.lit("")
    valid = _movie_lines_with_reason(lines).where((F.col("movieId") > 0) & titled)
    latest = F.max(F.struct("archive", "line_no", "title", "genres")).alias("latest")
    return (valid.groupBy("movieId").agg(latest)
            .select("movieId", "latest.title", "latest.genres", F.col("latest.archive").alias("source")))


def upsert_movies(movies: DataFrame, winners: DataFrame) -> DataFrame:
    """Merge: a winner replaces the movie row of its id or adds one; other rows stay."""
    kept = movies.join(winners.select("movieId"), "movieId", "left_anti").select(
        "movieId", "title", "genres", F.lit(None).cast("string").alias("source"))
    return kept.unionByName(winners.select("movieId", "title", "genres", "source"))


def archive_manifest(lines: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per (archive, member): lines, valid rows, quarantined lines and the README's
    declared record count for the two data members."""
    counts = lines.groupBy("archive", "member").agg(F.count(F.lit(1)).alias("n_lines"))
    bad = quarantine.groupBy("archive", "member").agg(F.count(F.lit(1)).alias("n_quarantined"))
    readme = (lines.where((F.col("member") == F.lit(README_MEMBER)) & F.col("line").rlike(DECLARED_COUNTS))
              .groupBy("archive")
              .agg(F.min(F.struct("line_no", "line")).alias("first"))
              .select("archive",
                      F.regexp_extract("first.line", DECLARED_COUNTS, 1).cast("bigint").alias("_ratings"),
                      F.regexp_extract("first.line", DECLARED_COUNTS, 2).cast("bigint").alias("_movies")))
    data_member = F.col("member").isin(RATINGS_MEMBER, MOVIES_MEMBER)
    declared = (F.when(F.col("member") == F.lit(RATINGS_MEMBER), F.col("_ratings"))
                .when(F.col("member") == F.lit(MOVIES_MEMBER), F.col("_movies")))
    out = (counts.join(bad, ["archive", "member"], "left").join(readme, "archive", "left")
           .withColumn("n_quarantined", F.coalesce("n_quarantined", F.lit(0)).cast("bigint"))
           .withColumn("declared", declared))
    return out.select(
        "archive", "member", "n_lines",
        F.when(data_member, F.col("n_lines") - F.col("n_quarantined")).alias("n_valid"),
        "n_quarantined", "declared",
        F.when(F.col("declared").isNotNull(), F.col("declared") == F.col("n_lines")).alias("matches"))
