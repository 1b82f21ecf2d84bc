"""Validation, upserts and arrival-order operators on hand-made rows."""

import datetime as dt

from rateline.operators import cleaning, relational

SCHEMA = "userId long, movieId long, rating double, timestamp long, loaded_at timestamp"
T0 = 946771200


def at(seconds):
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)


def test_quarantine_reasons_in_order(spark):
    rows = [(None, 1, 9.0, 0, at(T0)), (1, 1, 3.7, 0, at(T0)), (1, 1, 3.0, 0, at(T0)),
            (1, 1, 3.0, T0 + 10, at(T0)), (1, 1, 3.0, T0, at(T0)), (1, 1, 3.0, T0, at(T0))]
    raw = spark.createDataFrame(rows, SCHEMA)
    reasons = sorted((r.reason, r.copies) for r in cleaning.ratings_quarantine(raw).collect())
    assert reasons == [("bad_rating", 1), ("bad_time", 1), ("bad_time", 1), ("null_field", 1)]
    clean = cleaning.clean_ratings(raw).collect()
    assert len(clean) == 1 and clean[0].copies == 2


def test_triage_parts_equal_clean_and_quarantine(spark):
    rows = [(None, 1, 9.0, 0, at(T0)), (1, 1, 3.7, 0, at(T0)), (1, 1, 3.0, 0, at(T0)),
            (1, None, None, None, at(T0)), (1, None, None, None, at(T0)),
            (1, 1, 3.0, T0 + 10, at(T0)), (1, 1, 3.0, T0, at(T0)), (1, 1, 3.0, T0, at(T0)),
            (2, 5, 0.5, T0 - 1, at(T0))]
    raw = spark.createDataFrame(rows, SCHEMA)
    triaged = cleaning.triage_ratings(raw)
    for part, whole in ((cleaning.clean_part, cleaning.clean_ratings),
                        (cleaning.quarantine_part, cleaning.ratings_quarantine)):
        got, want = part(triaged), whole(raw)
        assert got.columns == want.columns
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_current_rating_latest_wins_regardless_of_arrival(spark):
    rows = [(1, 1, 2.0, T0, at(T0 + 5)), (1, 1, 4.0, T0 + 100, at(T0 + 200)),
            (1, 1, 1.0, T0 + 50, at(T0 + 900)),  # late and older: never replaces the newer one
            (1, 1, 4.0, T0 + 100, at(T0 + 200))]  # an exact copy
    raw = spark.createDataFrame(rows, SCHEMA)
    for parts in (1, 3):
        cur = cleaning.current_ratings(cleaning.clean_ratings(raw.repartition(parts))).first()
        assert (cur.rating, cur.timestamp, cur.versions, cur.first_timestamp) == (4.0, T0 + 100, 3, T0)


def test_superseded_matches_brute_force_over_a_hot_pair(spark):
    rows = []
    for i in range(300):
        ts = T0 + (i * 7919) % 5000 * 60
        loaded = ts + (10 * 86400 if i % 4 == 0 else 3600)
        rows.append((1, 1, float(1 + i % 5), ts, at(loaded)))
    rows += [(2, 5, 3.0, T0, at(T0 + 5 * 86400))]
    raw = spark.createDataFrame(rows, SCHEMA)
    clean = cleaning.clean_ratings(raw)
    got = {(r.timestamp, r.loaded_at, r.rating): r.superseded
           for r in cleaning.late_arrivals(clean, 3, partitions=6).collect()}
    distinct = {(u, m, r, t, la) for (u, m, r, t, la) in rows}
    want = {}
    for (u, m, r, t, la) in distinct:
        if (la - at(t)).total_seconds() > 3 * 86400:
            want[(t, la, r)] = any(u2 == u and m2 == m and t2 > t and la2 < la
                                   for (u2, m2, _, t2, la2) in distinct)
    assert got == want
    assert any(want.values()) and not all(want.values())


def test_revisions_pick_first_and_last(spark):
    rows = [(1, 1, 2.0, T0, at(T0)), (1, 1, 5.0, T0 + 10, at(T0 + 10)), (1, 1, 4.0, T0 + 10, at(T0 + 20)),
            (2, 2, 3.0, T0, at(T0)), (2, 2, 4.0, T0, at(T0 + 1))]
    raw = spark.createDataFrame(rows, SCHEMA)
    out = cleaning.rating_revisions(cleaning.clean_ratings(raw)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.versions, r.first_rating, r.last_rating, r.change) == (3, 2.0, 4.0, 2.0)


def test_anti_join_treats_nulls_as_equal(spark):
    schema = "userId long, movieId long, title string"
    rows = spark.createDataFrame([(1, 1, None), (2, 2, "X")], schema)
    kept = spark.createDataFrame([(1, 1, None)], schema)
    assert [r.userId for r in relational.anti_join_rows(rows, kept).collect()] == [2]


def test_movies_quality_flags(spark):
    movies = spark.createDataFrame(
        [(1, "A (1995)", "Action|Drama"), (2, "B (1995) ", "action"), (3, "C", None), (4, "D (2000)", "(no genres listed)"),
         (5, "E (2001)", "Drama|Drama"), (6, "F (2002)", "Drama|(no genres listed)"), (7, "G (2003)", "")],
        "movieId long, title string, genres string")
    current = spark.createDataFrame([(1, 1)], "userId long, movieId long")
    out = {r.movieId: r for r in cleaning.movies_quality(movies, current).collect()}
    assert [out[i].bad_genres for i in range(1, 8)] == [False, True, True, False, True, True, True]
    assert out[2].padded_title and out[2].no_year and out[3].no_year and not out[1].no_year
    assert out[1].n_ratings == 1 and out[2].n_ratings == 0


def test_merging_arrival_halves_equals_one_upsert(spark, sf001):
    from rateline.plans import jobs
    from pyspark.sql import functions as F
    clean = jobs.analysis(spark, sf001).clean
    cut = clean.agg(F.expr("percentile_approx(unix_micros(loaded_at), 0.5)")).first()[0]
    early = clean.where(F.unix_micros("loaded_at") < cut)
    late = clean.where(F.unix_micros("loaded_at") >= cut)
    merged = cleaning.merge_current(cleaning.current_ratings(early), cleaning.current_ratings(late))
    whole = cleaning.current_ratings(clean)
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0
