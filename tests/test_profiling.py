"""Profiles of small tables, with values worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from rateline.functions import columns
from rateline.operators import cleaning, effects, relational
from rateline.plans.analysis import Analysis


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_first_rows_in_key_order(spark):
    df = spark.createDataFrame([(2, 1), (1, 9), (1, 3), (3, 1)], "userId long, movieId long")
    assert rows(relational.head_rows(df, ["userId", "movieId"], 3)) == [(1, 1, 3), (2, 1, 9), (3, 2, 1)]


def test_epoch_seconds_become_utc_times(spark):
    df = spark.createDataFrame([(0,), (947073600,), (None,)], "t long")
    times = df.select(F.date_format(columns.epoch_to_timestamp("t"), "yyyy-MM-dd HH:mm:ss"))
    assert rows(times) == [("1970-01-01 00:00:00",), ("2000-01-05 12:00:00",), (None,)]


def test_effects_join_their_rows_and_null_keys(spark):
    train = spark.createDataFrame([(1, 5.0), (1, 3.0), (None, 1.0)], "movieId long, rating double")
    joined = effects.effect_columns(effects.fit(train, [effects.MOVIE]), spark.createDataFrame([(1,), (None,), (2,)], "movieId long"))
    assert set(rows(joined.select("movieId", "b_movie"))) == {(1, 1.0), (None, -2.0), (2, None)}


def test_best_lambda_is_the_least_of_equals_and_never_a_null_score(spark):
    def best(scores):
        swept = type("Swept", (Analysis,), {"sweep": spark.createDataFrame(scores, "lam double, rmse double")})
        tuned = object.__new__(swept)
        tuned.error = "rmse"
        return tuned.best

    assert best([(2.0, 1.0), (1.0, 1.0), (3.0, None)]) == (1.0, 1.0)
    assert best([(2.0, None)]) is None


def test_only_rows_with_an_earlier_newer_rating_are_superseded(spark):
    def at(day):
        return dt.datetime(2001, 1, day, tzinfo=dt.timezone.utc)

    def given(day):
        return int(at(day).timestamp())

    clean = spark.createDataFrame([
        (1, 1, 3.0, given(1), at(20), 1), (1, 1, 4.0, given(5), at(5), 1),  # the newer one came first
        (2, 1, 3.0, given(1), at(10), 1), (2, 1, 4.0, given(5), at(11), 1),  # both late, in order
        (3, 1, 3.0, given(1), at(10), 1), (4, 1, 2.0, given(1), at(1), 1),  # a lone late one, and one in time
    ], "userId long, movieId long, rating double, timestamp long, loaded_at timestamp, copies long")
    found = cleaning.late_arrivals(clean).select("userId", "rating", F.expr("delay_s / 86400"), "superseded")
    assert sorted(rows(found)) == [(1, 3.0, 19.0, True), (2, 3.0, 9.0, False), (2, 4.0, 6.0, False), (3, 3.0, 9.0, False)]
    revised = cleaning.rating_revisions(clean).select("userId", "versions", "change")
    assert sorted(rows(revised)) == [(1, 2, 1.0), (2, 2, 1.0)]
