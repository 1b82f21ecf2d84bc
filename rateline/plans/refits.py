"""Jobs that try other ways to fit the rating model, or put a fitted one to use.

Like the jobs of :mod:`rateline.plans.jobs`, each takes a session and a data folder. In
all of them the effect of a key that the model has not seen counts as 0, so models that
know different keys can be compared on the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateline.operators import cleaning, effects, relational, trees
from rateline.operators.effects import REGULARIZED_EFFECTS, Effect
from rateline.plans import jobs
from rateline.plans.analysis import DeliveredAnalysis
from rateline.plans.output import present
from rateline.plans.published import load_model, publish_model
from rateline.plans.workspace import Workspace
from rateline.session import materialize


def _with_features(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    return relational.derive_features(relational.join_movies(ratings, movies))


def report_on_lines(spark: SparkSession, lines: DataFrame, ws: Workspace) -> DataFrame:
    """The whole analysis of archive lines, wherever they were read from.

    Writes the quarantine, the model table, the splits and the final effect tables to the
    workspace. Returns the scores of steps 1 to 8, as the ratings report does, with
    ``rmse_zero`` beside ``rmse`` for steps whose held-out rows have unseen keys.
    """
    a = DeliveredAnalysis(spark, lines, ws)
    _ = a.quarantine
    columns = ["step", "method", "lam", "rmse", "rmse_zero", "n_unscored"]
    methods = [*jobs.METHODS, "model_regularized", "final_validation"]
    names = spark.createDataFrame(list(enumerate(methods, 1)), "step int, method string")
    scores = a.prefix_scores.withColumn("lam", F.lit(None).cast("double"))
    if a.final_model is not None:
        publish_model(ws, a.final_model)
        best = a.sweep.where(F.col("lam") == a.best[0]).withColumn("step", F.lit(7))
        scores = relational.union_rows(scores, best, a.final_scores.withColumn("step", F.lit(8)))
    out = names.join(scores, "step", "left").withColumn("n_unscored", F.coalesce("n_unscored", F.lit(0)).cast("bigint"))
    return present(out.select(*columns))


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole analysis of the delivered drops alone, from text lines to validated scores."""
    tables = jobs.analysis(spark, data_dir).tables
    ws = Workspace.for_inputs(spark, [tables.archive_lines_path], {"job": "archive_report"})
    return report_on_lines(spark, tables.archive_lines(), ws)


def score_new_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the saved final model for the delivered ratings, which it was not fitted on."""
    a = jobs.analysis(spark, data_dir)
    jobs.effect_tables(spark, data_dir)
    if a.final_model is None:
        return spark.createDataFrame([], "userId bigint, movieId bigint, rating double, timestamp bigint, "
                                         "pred double, n_unseen int, pred_zero double, error double")
    rows = _with_features(jobs.load_archive_ratings(spark, data_dir), a.movies())
    return effects.score_rows(load_model(a.ws), rows).select(
        "userId", "movieId", "rating", "timestamp", "pred", "n_unseen", "pred_zero",
        (F.col("pred_zero") - F.col("rating")).alias("error"))


def retrain_with_drops(spark: SparkSession, data_dir: str, lam: float = 5) -> DataFrame:
    """Refit with the delivered ratings and movies, and publish the better of the old and new model.

    Both are scored on the validation rows, whose (userId, movieId) pairs are never fitted.
    """
    a = jobs.analysis(spark, data_dir)
    movies = jobs.load_archive_movies(spark, data_dir)
    held_out = a.validation
    columns = ["userId", "movieId", "rating", "timestamp"]
    # Only delivered pairs can be held out. Ranges of users keep the rows of each together for the fit.
    delivered = jobs.load_archive_ratings(spark, data_dir).select(*columns).join(
        held_out.select("userId", "movieId"), ["userId", "movieId"], "left_anti").select(*columns)
    fitted = cleaning.latest_ratings(a.dev.select(*columns).union(delivered).repartitionByRange("userId", "movieId"))
    fitted = materialize(_with_features(fitted, movies), "retraining-rows")
    models = {"before": (a.fitted_on_dev(float(lam)), held_out),
              "after": (effects.fit(fitted, REGULARIZED_EFFECTS, [lam]), _with_features(held_out, movies))}
    rows = []
    for name, (model, scored) in models.items():
        rmse = effects.score_table(model, scored, sweep_slots=[0]).first()["rmse_zero"]
        rows.append((name, model.n, model.table("user").count(), model.table("movie").count(), rmse))
    before, after = rows[0][-1], rows[1][-1]
    better = "after" if after is not None and (before is None or after < before) else "before"
    ws = Workspace.for_inputs(spark, [a.tables.ratings_path, a.tables.movies_path, a.tables.archive_lines_path],
                              {"job": "retrain_with_drops", "lam": lam})
    publish_model(ws, models[better][0])
    return present(spark.createDataFrame(
        [(*row, row[0] == better) for row in rows],
        "model string, n_fit bigint, n_users bigint, n_movies bigint, rmse double, published boolean"))


def cross_validate_lambda(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 3) -> DataFrame:
    """Choose lambda by k-fold cross-validation on the development rows, then score validation once.

    A row's fold comes from a digest of its keys. Rows whose user or movie occurs in no
    other fold are always fitted and never scored.
    """
    a = jobs.analysis(spark, data_dir)
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), "userId", "movieId"))
    fold = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % k
    rows = a.dev.select("rating", *(e.key for e in REGULARIZED_EFFECTS), fold.cast("int").alias("fold"))
    for key in ("movieId", "userId"):
        spread = rows.groupBy(key).agg((F.min("fold") < F.max("fold")).alias(f"{key}_spread"))
        rows = rows.join(spread, key)
    rows = materialize(rows.withColumn("held", F.when(F.expr("movieId_spread AND userId_spread"), F.col("fold"))), "folds")
    scores = []
    for i in range(k):
        model = effects.fit(rows.where(~F.col("held").eqNullSafe(i)), REGULARIZED_EFFECTS, a.lambdas)
        scores.append(effects.score_table(model, rows.where(F.col("held") == i), sweep_slots=range(len(a.lambdas))))
    swept = materialize(relational.union_rows(*scores).groupBy("lam").agg(
        F.avg("rmse_zero").alias("rmse"), F.stddev_samp("rmse_zero").alias("rmse_sd"), F.sum("n").alias("n_scored")), "cross-validation")
    best = swept.where("rmse IS NOT NULL").orderBy("rmse", "lam").first()
    chosen = F.lit(False) if best is None else F.col("lam") == best["lam"]
    final = None if best is None else effects.score_table(
        a.fitted_on_dev(best["lam"]), a.validation, sweep_slots=[0]).first()["rmse_zero"]
    return present(swept.select("lam", "rmse", "rmse_sd", "n_scored", chosen.alias("chosen"),
                                F.when(chosen, F.lit(final).cast("double")).alias("validation_rmse")))


def tune_effect_lambdas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give each effect its own lambda, chosen on test in fitting order, and score validation with them."""
    a = jobs.analysis(spark, data_dir)
    inner = a.splits.where(F.col("split").isin("train", "test"))
    steps = effects.fit_stepwise(inner, F.col("split") == "train", REGULARIZED_EFFECTS, [a.lambdas] * 5)
    final = effects.fit_stepwise(a.holdout, F.col("split") == "dev", REGULARIZED_EFFECTS, [[s.lam] for s in steps])[-1]
    rows = [(i, s.effect, s.lam, s.rmse, s.n_unseen) for i, s in enumerate(steps, 1)]
    return present(spark.createDataFrame([*rows, (6, "validation", None, final.rmse, final.n_unseen)],
                                         "step int, effect string, lam double, rmse double, n_unseen bigint"))


def time_effects_model(spark: SparkSession, data_dir: str, lam: float = 5) -> DataFrame:
    """What effects of time add to the regularized model, by test error.

    They are a movie's popularity and a user's taste per calendar year, and how many
    ratings the user gave on the same day.
    """
    a = jobs.analysis(spark, data_dir)
    day, year = F.expr("timestamp div 86400"), F.year(F.date_from_unix_date(F.expr("int(timestamp div 86400)")))
    daily = a.model_input.groupBy("userId", day.alias("day")).agg(F.count(F.lit(1)).alias("day_count"))
    rows = a.splits.where(F.col("split").isin("train", "test")).withColumn("day", day).join(daily, ["userId", "day"])
    rows = materialize(rows.select(
        "split", "rating", *(e.key for e in REGULARIZED_EFFECTS), "day_count",
        F.struct("movieId", year.alias("year")).alias("movie_year"),
        F.struct("userId", year.alias("year")).alias("user_year")), "timed-ratings")
    timed = [Effect(name, name) for name in ("movie_year", "user_year", "day_count")]
    steps = effects.fit_stepwise(rows, F.col("split") == "train", [*REGULARIZED_EFFECTS, *timed], [[lam]] * 8)[4:]
    out, last = [(0, "regularized", steps[0].rmse, steps[0].n_unseen, None)], steps[0].rmse
    for i, s in enumerate(steps[1:], 1):
        out.append((i, s.effect, s.rmse, s.n_new, None if s.rmse is None else last - s.rmse))
        last = s.rmse
    return present(spark.createDataFrame(out, "step int, effect string, rmse double, n_unseen bigint, gain double"))


#: Binned features of the trees, in SQL: how much and how well a movie and a user are known,
#: how they differ from the mean, and the movie's age at the rating. Each has at most 12 bins.
TREE_FEATURES = {
    "movie_count": "least(11, int(log2(coalesce(n_movie, 0) + 1)))",
    "user_count": "least(11, int(log2(coalesce(n_user, 0) + 1)))",
    "movie_level": "greatest(0, least(11, int(floor(6 + 4 * coalesce(b_movie, 0)))))",
    "user_level": "greatest(0, least(11, int(floor(6 + 4 * coalesce(b_user, 0)))))",
    "movie_age": "coalesce(greatest(1, least(11, 1 + int((year(date) - released) div 6))), 0)",
}


def tree_model(spark: SparkSession, data_dir: str, lam: float = 5) -> DataFrame:
    """Correct the regularized model with boosted trees, learnt from what it leaves of all dev rows.

    Writes the trees and the validation errors of both predictions to the workspace.
    """
    a = jobs.analysis(spark, data_dir)
    model = a.fitted_on_dev(float(lam))

    def prepared(rows: DataFrame) -> DataFrame:
        tables = [t.select(e.key, F.struct("n", F.col("b")[0].alias("b")).alias("b")) for e, t in zip(model.effects, model.tables)]
        rows = effects.attach_effects(rows, model.effects, tables)
        base = sum((F.coalesce(F.col(f"_b_{e.name}.b"), F.lit(0.0)) for e in model.effects), F.lit(0.0))
        rows = rows.withColumns({"base": F.lit(model.mu).cast("double") + base} | {
            f"{value}_{name}": F.col(f"_b_{name}.{value}") for name in ("movie", "user") for value in ("n", "b")})
        return rows.select("userId", "movieId", "rating", "base", *(F.expr(sql).alias(name) for name, sql in TREE_FEATURES.items()))

    rows = prepared(a.dev).withColumn("left", F.col("rating") - F.col("base"))
    found = trees.fit_trees(materialize(trees.to_cells(rows, list(TREE_FEATURES), "left"), "tree-cells"), list(TREE_FEATURES))
    ws = Workspace(spark, a.ws.path(f"tree_model_{lam}"))
    nodes = [(i, number, node.feature, node.cut, node.value) for i, tree in enumerate(found) for number, node in tree.items()]
    ws.table("trees", lambda: spark.createDataFrame(nodes, "tree int, node int, feature string, cut int, value double"))
    scored = prepared(a.validation).withColumn("pred", F.col("base") + F.expr(trees.correction_sql(found)))
    scored = ws.table("scored", lambda: scored.select("userId", "movieId", "rating", "base", "pred"))
    ws.table("errors", lambda: scored.agg(*(F.expr(f"sqrt(avg(pow({c} - rating, 2))) AS {c}_rmse") for c in ("base", "pred"))))
    return scored
