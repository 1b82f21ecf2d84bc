"""Validation, de-duplication and upserts of raw rating events.

All operators are single grouped aggregates or joins; hot users and movies are
absorbed by partial (map-side) aggregation, and no group is ever collected into a list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateline.functions import columns as C
from rateline.session import materialize

RATING_COLUMNS = ["userId", "movieId", "rating", "timestamp", "loaded_at"]
PAIR = ["userId", "movieId"]


def rating_reason() -> Column:
    """First validation rule a raw rating row breaks, or null when it is valid."""
    any_null = (F.col("userId").isNull() | F.col("movieId").isNull()
                | F.col("rating").isNull() | F.col("timestamp").isNull())
    bad_time = ((F.col("timestamp") < F.lit(C.EARLIEST_RATING_TIME))
                | (F.col("timestamp") > F.unix_seconds(F.col("loaded_at"))))
    return (F.when(any_null, F.lit("null_field"))
            .when(~C.is_valid_rating("rating"), F.lit("bad_rating"))
            .when(bad_time, F.lit("bad_time")))


def with_copies(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per distinct value of ``columns`` with ``copies``, the rows equal to it."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def triage_ratings(ratings: DataFrame) -> DataFrame:
    """Every distinct raw row once, with ``reason`` (null when valid), ``copies`` and
    ``valid``: what the clean table and the quarantine are parts of.

    Rows are dealt by ranges of user and movie. So the current rating of a pair follows
    without another shuffle, the ratings of a user stay together in tables written from
    these rows, and a user with very many ratings is spread over several tasks.
    """
    tagged = ratings.withColumn("reason", rating_reason()).repartitionByRange(*PAIR)
    return (with_copies(tagged, RATING_COLUMNS + ["reason"])
            .withColumn("valid", F.col("reason").isNull()))


def clean_part(triaged: DataFrame) -> DataFrame:
    """The valid rows of :func:`triage_ratings`, as :func:`clean_ratings` gives them."""
    return triaged.where(F.col("valid")).select(*RATING_COLUMNS, "copies")


def quarantine_part(triaged: DataFrame) -> DataFrame:
    """The invalid rows of :func:`triage_ratings`, as :func:`ratings_quarantine` gives them."""
    return triaged.where(~F.col("valid")).select(*RATING_COLUMNS, "reason", "copies")


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Valid rows, one per distinct row, with the number of copies received."""
    valid = ratings.where(rating_reason().isNull())
    return with_copies(valid, RATING_COLUMNS)


def ratings_quarantine(ratings: DataFrame) -> DataFrame:
    """Distinct invalid rows with the first rule each breaks and the copies received."""
    tagged = ratings.withColumn("reason", rating_reason()).where(F.col("reason").isNotNull())
    return with_copies(tagged, RATING_COLUMNS + ["reason"])


def current_ratings(clean: DataFrame) -> DataFrame:
    """Upsert: one row per (userId, movieId), the latest valid rating winning.

    The winner has the greatest timestamp, then loaded_at, then rating. ``clean`` must
    hold distinct rows, so ``versions`` counts distinct valid rows of the pair.
    """
    latest = F.max(F.struct("timestamp", "loaded_at", "rating")).alias("latest")
    return (clean.groupBy(*PAIR)
            .agg(latest,
                 F.count(F.lit(1)).alias("versions"),
                 F.min("timestamp").alias("first_timestamp"))
            .select(*PAIR, "latest.rating", "latest.timestamp", "latest.loaded_at",
                    "versions", "first_timestamp"))


def merge_current(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Fold a second set of current rows into ``current``; both keyed by (userId, movieId).

    ``updates`` must summarise rows ``current`` has not seen, so versions add up.
    """
    both = current.unionByName(updates)
    latest = F.max(F.struct("timestamp", "loaded_at", "rating")).alias("latest")
    return (both.groupBy(*PAIR)
            .agg(latest, F.sum("versions").alias("versions"),
                 F.min("first_timestamp").alias("first_timestamp"))
            .select(*PAIR, "latest.rating", "latest.timestamp", "latest.loaded_at",
                    "versions", "first_timestamp"))


def rating_revisions(clean: DataFrame) -> DataFrame:
    """Pairs rated at two or more distinct times, with first and latest values."""
    first = F.min(F.struct(F.col("timestamp"), (-F.unix_micros("loaded_at")).alias("neg_loaded"),
                           (-F.col("rating")).alias("neg_rating"), F.col("rating"))).alias("first")
    last = F.max(F.struct("timestamp", "loaded_at", "rating")).alias("last")
    return (clean.groupBy(*PAIR)
            .agg(first, last, F.count(F.lit(1)).alias("versions"))
            .where("first.timestamp < last.timestamp")
            .select(*PAIR, "versions",
                    F.col("first.timestamp").alias("first_timestamp"),
                    F.col("first.rating").alias("first_rating"),
                    F.col("last.timestamp").alias("last_timestamp"),
                    F.col("last.rating").alias("last_rating"),
                    (F.col("last.rating") - F.col("first.rating")).alias("change")))


def late_arrivals(clean: DataFrame, lag_days: float = 3, partitions: int | None = None) -> DataFrame:
    """Valid rows that arrived more than ``lag_days`` after they were given.

    ``superseded`` tells whether a newer rating of the same pair (greater timestamp)
    had already arrived (smaller loaded_at). Only pairs with a late row and ratings of
    different times can have such rows. For them it is a running maximum of timestamp in
    arrival order, computed by :func:`max_before_in_arrival_order` without putting a hot
    pair in a single task; all other rows are only filtered.
    """
    rows = clean.select(*RATING_COLUMNS)
    late = C.later_than("loaded_at", "timestamp", lag_days * 86400)
    revised = rows.groupBy(*PAIR).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.bool_or(late).alias("late"))
    revised = materialize(revised.where("late and first < last").select(*PAIR), "revised_pairs")
    ordered = max_before_in_arrival_order(rows.join(revised, PAIR, "left_semi"), partitions)
    others = rows.where(late).join(revised, PAIR, "left_anti").withColumn("prior_max_timestamp", F.lit(None).cast("long"))
    return (ordered.where(late).unionByName(others)
            .select(*RATING_COLUMNS,
                    C.whole_seconds_between("loaded_at", "timestamp").alias("delay_s"),
                    F.coalesce(F.col("prior_max_timestamp") > F.col("timestamp"), F.lit(False))
                    .alias("superseded")))


def max_before_in_arrival_order(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Add ``prior_max_timestamp``: the greatest timestamp of the same pair among rows
    that arrived strictly earlier (smaller loaded_at), or null.

    Rows are range-partitioned by (pair, loaded_at), so a pair with very many rows is
    spread over several partitions of consecutive arrival ranges. The result combines
    (1) the maximum over earlier partitions of the pair, from a small per-(partition,
    pair) summary, and (2) a running maximum inside the partition. Equal keys never
    straddle a range boundary, so "earlier partition" means strictly earlier arrival.
    """
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    arrival = F.unix_micros("loaded_at")
    ranged = (rows.withColumn("_arrival", arrival)
              .repartitionByRange(n, "userId", "movieId", "_arrival")
              .withColumn("_part", F.spark_partition_id()))
    ranged = materialize(ranged, "arrival_ranges")
    summary = ranged.groupBy("_part", *PAIR).agg(F.max("timestamp").alias("_part_max"))
    earlier = (summary
               .withColumn("_carry", F.max("_part_max").over(
                   _window(PAIR, "_part").rowsBetween(_unbounded_preceding(), -1)))
               .select("_part", *PAIR, "_carry"))
    inside = _window(["_part", *PAIR], "_arrival").rangeBetween(_unbounded_preceding(), -1)
    local = ranged.withColumn("_local", F.max("timestamp").over(inside))
    return (local.join(earlier, ["_part", *PAIR], "left")
            .withColumn("prior_max_timestamp", F.greatest("_local", "_carry"))
            .drop("_arrival", "_part", "_local", "_carry"))


def _window(partition: list[str], order: str):
    from pyspark.sql import Window
    return Window.partitionBy(*partition).orderBy(order)


def _unbounded_preceding() -> int:
    from pyspark.sql import Window
    return Window.unboundedPreceding


def movies_quality(movies: DataFrame, current: DataFrame) -> DataFrame:
    """Per movie: release year, title and genre problems, and its current ratings."""
    tags = C.genre_tags("genres")
    allowed = F.array(*[F.lit(t) for t in C.STANDARD_GENRES])
    bad_tag = F.exists(tags, lambda t: (t == F.lit("")) | ~F.array_contains(allowed, t))
    repeated = F.size(F.array_distinct(tags)) < F.size(tags)
    placeholder_alone = F.col("genres") == F.lit(C.NO_GENRES)
    bad_genres = (F.col("genres").isNull() | (F.col("genres") == F.lit(""))
                  | (~placeholder_alone & (bad_tag | repeated)))
    counts = current.groupBy("movieId").agg(F.count(F.lit(1)).alias("n_ratings"))
    released = C.release_year("title")
    return (movies.join(counts, "movieId", "left")
            .select("movieId", "title", released.alias("released"),
                    released.isNull().alias("no_year"),
                    (F.col("title") != C.trim_chars("title")).alias("padded_title"),
                    bad_genres.alias("bad_genres"),
                    F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings")))


def orphan_ratings(current: DataFrame, movies: DataFrame) -> DataFrame:
    """Current ratings whose movie is missing from the movie table, per movie id."""
    orphans = current.join(movies.select("movieId"), "movieId", "left_anti")
    return (orphans.groupBy("movieId")
            .agg(F.count(F.lit(1)).alias("n_ratings"),
                 F.count_distinct("userId").alias("n_users"),
                 F.min("timestamp").alias("first_timestamp"),
                 F.max("timestamp").alias("last_timestamp")))


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (userId, movieId) of ratings without load times: the greatest timestamp, then rating, wins."""
    latest = F.max(F.struct("timestamp", "rating")).alias("latest")
    return ratings.groupBy("userId", "movieId").agg(latest).select("userId", "movieId", "latest.rating", "latest.timestamp")
