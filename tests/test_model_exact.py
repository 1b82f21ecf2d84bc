"""The additive model on an eight-row training set worked out in rational arithmetic."""

from fractions import Fraction as Q

import pytest
from pyspark.sql import functions as F

from rateline.operators import effects, relational

W0, W1 = 946771200, 947376000
MOVIES = [(1, "Alpha (1995)", "A|B"), (2, "Beta (2000)", "A|B"), (3, "Gamma (1995)", "B")]
TRAIN = [(1, 1, 5.0, W0), (1, 2, 3.0, W0), (2, 1, 4.0, W1), (2, 3, 2.0, W0),
         (3, 2, 3.5, W1), (3, 3, 1.0, W1), (3, 1, 4.5, W0), (4, 2, 5.0, W1)]
TEST = [(1, 3, 2.0, W1), (2, 2, 4.0, W0), (4, 1, 5.0, W1)]


def _model_table(spark, rows):
    ratings = spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long")
    movies = spark.createDataFrame(MOVIES, "movieId long, title string, genres string")
    return relational.derive_features(relational.join_movies(ratings, movies))


def _b(model, name):
    t = model.table(name)
    return {tuple(r)[0]: r["b"][0] for r in t.select(t.columns[0], "b").collect()}


def _close(a, b):
    return abs(a - float(b)) < 1e-9


@pytest.fixture(scope="module")
def frames(spark):
    return _model_table(spark, TRAIN), _model_table(spark, TEST)


def test_unregularized_effects(frames):
    train, _ = frames
    m = effects.fit(train, effects.FIVE_EFFECTS, [0.0])
    assert _close(m.mu, Q(7, 2))
    assert all(_close(_b(m, "movie")[k], v) for k, v in {1: 1, 2: Q(1, 3), 3: -2}.items())
    assert all(_close(_b(m, "user")[k], v) for k, v in {1: Q(-1, 6), 2: 0, 3: Q(-5, 18), 4: Q(7, 6)}.items())
    assert all(_close(_b(m, "genres")[k], v) for k, v in {"A|B": Q(-5, 108), "B": Q(5, 36)}.items())
    week = sorted(_b(m, "week").values())
    assert _close(week[0], Q(-7, 36)) and _close(week[1], Q(7, 36))
    assert all(_close(_b(m, "release")[k], v) for k, v in {1995: Q(7, 90), 2000: Q(-7, 54)}.items())


def test_regularized_effects_at_two(frames):
    train, _ = frames
    m = effects.fit(train, effects.REGULARIZED_EFFECTS, [2.0])
    assert all(_close(_b(m, "movie")[k], v) for k, v in {1: Q(3, 5), 2: Q(1, 5), 3: -1}.items())
    assert all(_close(_b(m, "user")[k], v)
               for k, v in {1: Q(1, 20), 2: Q(-3, 20), 3: Q(-13, 50), 4: Q(13, 30)}.items())
    assert all(_close(_b(m, "genres")[k], v) for k, v in {"A|B": Q(521, 2400), "B": Q(-159, 400)}.items())
    assert all(_close(_b(m, "release")[k], v) for k, v in {1995: Q(599, 100800), 2000: Q(-4727, 216000)}.items())
    summed = effects.fit(train, effects.FIVE_EFFECTS, [2.0])
    assert all(_close(_b(summed, "release")[k], v) for k, v in {1995: Q(599, 20160), 2000: Q(-4727, 72000)}.items())


def test_prefix_scores_and_no_clipping(frames):
    train, test = frames
    m = effects.fit(train, effects.FIVE_EFFECTS, [0.0])
    rmse = {r["step"]: r["rmse"] for r in effects.prefix_scores(m, test).collect()}
    expected = [1.258306, 0.419435, 0.552771, 0.486060, 0.484204, 0.479921]
    assert [round(rmse[k + 1], 6) for k in range(6)] == expected
    preds = sorted(r["pred"][0] for r in effects.predictions(m, test, upto=2).collect())
    assert round(preds[-1], 6) == 5.666667


def test_sweep_slots_equal_separate_fits(frames):
    train, test = frames
    grid = effects.fit(train, effects.REGULARIZED_EFFECTS, [0.0, 2.0])
    swept = {r["lam"]: r["rmse"] for r in effects.sweep_scores(grid, test).collect()}
    for lam, want in [(0.0, 0.482388), (2.0, 0.235467)]:
        single = effects.fit(train, effects.REGULARIZED_EFFECTS, [lam])
        one = effects.sweep_scores(single, test).first()["rmse"]
        assert round(swept[lam], 6) == want
        assert abs(one - swept[lam]) < 1e-12
    every_sum = effects.fit(train, effects.FIVE_EFFECTS, [2.0])
    assert round(effects.sweep_scores(every_sum, test).first()["rmse"], 6) == 0.243010


def test_unseen_key_gives_null_rmse_unless_zero(spark, frames):
    train, _ = frames
    m = effects.fit(train, effects.FIVE_EFFECTS, [0.0])
    odd = _model_table(spark, [(1, 1, 4.0, W1 + 7 * 86400 * 10)])
    row = effects.sweep_scores(m, odd).first()
    assert row["rmse"] is None and row["n_unscored"] == 1
    zero = effects.predictions(m, odd, unseen="zero").select(F.col("pred")[0]).first()[0]
    assert zero is not None


def test_shrunk_sum_at_zero_is_mean(frames):
    train, _ = frames
    plain = _b(effects.fit(train, [effects.MOVIE], [0.0]), "movie")
    mean = train.groupBy("movieId").agg(F.avg(F.col("rating") - F.lit(3.5)).alias("b")).collect()
    assert all(_close(plain[r["movieId"]], r["b"]) for r in mean)


def _tables(model):
    out = {}
    for e, t in zip(model.effects, model.tables):
        out[e.name] = {r[0]: (r["n"], list(r["b"])) for r in t.select(e.key, "n", "b").collect()}
    return out


def _same(a, b):
    assert a.keys() == b.keys()
    for name in a:
        assert a[name].keys() == b[name].keys(), name
        for key, (n, bs) in a[name].items():
            n2, bs2 = b[name][key]
            assert n == n2
            assert all((x is None and y is None) or abs(x - y) < 1e-12 for x, y in zip(bs, bs2)), (name, key)


def test_nested_fit_equals_two_separate_fits(spark):
    # Movie 4 (no year, null genres) and user 5 occur only among the outer rows, so the
    # inner model must not know them; one outer row has a null movie.
    movies_extra = [(4, "No Year", None)]
    rows = TRAIN + TEST + [(5, 4, 3.0, W0), (5, 1, 2.5, W1), (6, None, 4.0, W1)]
    ratings = spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long")
    movies = spark.createDataFrame(MOVIES + movies_extra, "movieId long, title string, genres string")
    dev = relational.derive_features(relational.join_movies(ratings, movies)).withColumn(
        "inner", F.struct("userId", "movieId", "timestamp").isin(
            [F.struct(F.lit(u).cast("long"), F.lit(m).cast("long"), F.lit(t).cast("long")) for u, m, _, t in TRAIN]))
    inner_lams, outer_lams = [0.0, 0.0, 2.5, 5.0], [0.0, 2.5, 5.0]
    nested = effects.fit_nested(dev, F.col("inner"), effects.REGULARIZED_EFFECTS, inner_lams, outer_lams,
                                inner_overrides={0: {"release": "sum"}})
    alone_in = effects.fit(dev.where("inner"), effects.REGULARIZED_EFFECTS, inner_lams,
                           overrides={0: {"release": "sum"}})
    alone_out = effects.fit(dev, effects.REGULARIZED_EFFECTS, outer_lams)
    assert _close(nested.mu_in, Q(sum(Q(r[2]) for r in TRAIN), len(TRAIN)))
    _same(_tables(nested.inner()), _tables(alone_in))
    for slot in range(len(outer_lams)):
        one = effects.fit(dev, effects.REGULARIZED_EFFECTS, [outer_lams[slot]])
        _same(_tables(nested.outer(slot)), _tables(one))
    assert _tables(nested.outer(1))["movie"].keys() == _tables(alone_out)["movie"].keys()



def test_model_at_some_slots_has_no_others(frames):
    train, _ = frames
    m = effects.fit(train, effects.REGULARIZED_EFFECTS, [0.0, 2.0, 5.0])
    part = m.at([2, 0])
    assert part.lams == [5.0, 0.0]
    for whole, own in zip(m.tables, part.tables, strict=True):
        kept = {r[0]: (r["n"], [r["b"][2], r["b"][0]]) for r in whole.collect()}
        assert {r[0]: (r["n"], r["b"]) for r in own.collect()} == kept


@pytest.mark.parametrize("overrides", [{0: {"release": "sum"}}, {1: {"movie": "mean"}}])
def test_scores_of_many_slots_equal_those_of_each(frames, overrides):
    train, test = frames
    test = test.withColumn("movieId", F.when(F.col("userId") < 4, F.col("movieId")))  # the last row names no known movie
    m = effects.fit(train, effects.REGULARIZED_EFFECTS, [0.0, 2.0], overrides=overrides)
    row = effects.score_table(m, test, sweep_slots=[1]).first()
    alone = effects.score_table(m.at([1]), test, sweep_slots=[0]).first()
    assert row["n_unscored"] == alone["n_unscored"] == 1 and row["rmse"] is None
    assert _close(row["rmse_zero"], alone["rmse_zero"])
