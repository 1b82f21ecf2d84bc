"""One job per published table of the ratings analysis.

Every job takes a session and the folder holding ``ratings.parquet``,
``movies.parquet`` and ``archive_lines.parquet`` and returns a DataFrame. Jobs share
the materialized stages of :class:`~rateline.plans.analysis.Analysis`, so running many
jobs over one folder computes each stage once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateline.functions import columns as C
from rateline.operators import cleaning, effects, profiling, relational, sampling
from rateline.operators.ordering import quantiles_from_counts, value_counts
from rateline.sources import archives
from rateline.plans.analysis import SPLITS, Analysis
from rateline.plans.output import present
from rateline.plans.published import publish_model
from rateline.plans.workspace import fingerprint

_ANALYSES: dict = {}


def analysis(spark: SparkSession, data_dir: str) -> Analysis:
    """The analysis of ``data_dir``, shared by jobs of the same session until its files change."""
    folder = data_dir.rstrip("/")
    files = fingerprint(spark, [f"{folder}/ratings.parquet", f"{folder}/movies.parquet"], {})
    key = (spark.sparkContext.applicationId, spark.sparkContext.getCheckpointDir(), folder, files)
    if key not in _ANALYSES:
        _ANALYSES[key] = Analysis(spark, data_dir)
    return _ANALYSES[key]


# Cleaning and upserts --------------------------------------------------------------

def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid raw ratings, one row per distinct row with its number of copies."""
    return analysis(spark, data_dir).clean


def ratings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct invalid raw ratings with the first rule each breaks."""
    return analysis(spark, data_dir).quarantine


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per (userId, movieId): the latest valid rating wins."""
    return analysis(spark, data_dir).current


def rating_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs rated at two or more times with their first and latest ratings."""
    return present(cleaning.rating_revisions(analysis(spark, data_dir).clean))


def late_arrivals(spark: SparkSession, data_dir: str, lag_days: float = 3) -> DataFrame:
    """Valid ratings that reached the store more than ``lag_days`` after they were given."""
    return cleaning.late_arrivals(analysis(spark, data_dir).clean, lag_days)


def movies_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and genre problems per movie, with its number of current ratings."""
    a = analysis(spark, data_dir)
    return cleaning.movies_quality(a.movies(), a.latest)


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings naming a movie the movie table lacks, per movie id."""
    a = analysis(spark, data_dir)
    return cleaning.orphan_ratings(a.latest, a.movies())


def join_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings with title and genres; orphans keep nulls."""
    a = analysis(spark, data_dir)
    return relational.join_movies(a.latest, a.movies())


# Features ------------------------------------------------------------------------------

def release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release year read from each movie title."""
    movies = analysis(spark, data_dir).movies()
    return movies.select("movieId", "title", C.release_year("title").alias("released"))


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating time of each current rating as a UTC instant."""
    cur = analysis(spark, data_dir).latest
    return cur.select("userId", "movieId", "timestamp", C.epoch_to_timestamp("timestamp").alias("rated_at"))


def round_to_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating time of each current rating rounded to the nearest Sunday midnight UTC."""
    cur = analysis(spark, data_dir).latest
    return cur.select("userId", "movieId", "timestamp", C.round_to_week("timestamp").alias("date"))


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per movie and genre tag position."""
    return profiling.explode_genres(analysis(spark, data_dir).movies(), ["movieId"])


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched current ratings with the rating week and release year."""
    a = analysis(spark, data_dir)
    return relational.derive_features(relational.join_movies(a.latest, a.movies()))


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model table: clean, current, enriched ratings with derived features."""
    return analysis(spark, data_dir).model_input


# Splits --------------------------------------------------------------------------------

def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-size sample per rating quartile stratum, ordered by a seeded digest."""
    return analysis(spark, data_dir).holdout.select("userId", "movieId", "stratum", "in_sample")


def select_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model row labelled 'sampled' or 'rest' by the hold-out sample."""
    part = F.when(F.col("in_sample"), "sampled").otherwise("rest").alias("part")
    return analysis(spark, data_dir).holdout.select("userId", "movieId", "rating", part)


def _semi_anti(a: Analysis):
    sampled = a.holdout.where("in_sample").select(*relational.MODEL_COLUMNS)
    rest = a.holdout.where("not in_sample").select(*relational.MODEL_COLUMNS)
    kept = sampling.semi_join_known(sampled, rest)
    dropped = relational.anti_join_rows(sampled, kept)
    return rest, kept, dropped


def semi_join_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled rows whose movie and whose user each occur among the rest."""
    _, kept, _ = _semi_anti(analysis(spark, data_dir))
    return kept.select("userId", "movieId", "rating")


def anti_join_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled rows that the known-key test dropped, matched on all columns."""
    _, _, dropped = _semi_anti(analysis(spark, data_dir))
    return dropped.select(*relational.MODEL_COLUMNS)


def union_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rest plus the dropped sampled rows: the development set."""
    rest, _, dropped = _semi_anti(analysis(spark, data_dir))
    return relational.union_rows(rest, dropped).select(*relational.MODEL_COLUMNS)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """'dev' or 'validation' per model row; validation keys all occur in dev."""
    return analysis(spark, data_dir).holdout.select("userId", "movieId", "split")


def nested_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """'train', 'test' or 'validation' per model row; test keys all occur in train."""
    return analysis(spark, data_dir).splits.select("userId", "movieId", "split")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: size, distinct keys, mean rating and keys unknown to train."""
    a = analysis(spark, data_dir)
    s = a.splits
    train_users = a.train.select("userId").distinct().withColumn("_tu", F.lit(1))
    train_movies = a.train.select("movieId").distinct().withColumn("_tm", F.lit(1))
    users = (s.select("split", "userId").distinct().join(train_users, "userId", "left")
             .groupBy("split").agg(F.count(F.lit(1)).alias("n_users"),
                                   F.count(F.when(F.col("_tu").isNull(), 1)).alias("unknown_users")))
    movies = (s.select("split", "movieId").distinct().join(train_movies, "movieId", "left")
              .groupBy("split").agg(F.count(F.lit(1)).alias("n_movies"),
                                    F.count(F.when(F.col("_tm").isNull(), 1)).alias("unknown_movies")))
    sizes = s.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"), F.avg("rating").alias("mean_rating"))
    labels = spark.createDataFrame([(x,) for x in SPLITS], "split string")
    out = (labels.join(sizes, "split", "left").join(users, "split", "left").join(movies, "split", "left")
           .select("split", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["n_rows", "n_users", "n_movies"]],
                   "mean_rating",
                   *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["unknown_users", "unknown_movies"]]))
    return present(out)


# Profiles ------------------------------------------------------------------------------

def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of each split (dev counts train plus test)."""
    a = analysis(spark, data_dir)
    counts = a.splits.groupBy("split").count()
    dev = a.splits.where(F.col("split").isin("train", "test")).agg(F.count(F.lit(1)).alias("count")) \
        .withColumn("split", F.lit("dev"))
    labels = spark.createDataFrame([(x,) for x in ["dev", "validation", "train", "test"]], "split string")
    return (labels.join(counts.unionByName(dev), "split", "left")
            .select("split", F.coalesce("count", F.lit(0)).cast("bigint").alias("n_rows"),
                    F.lit(len(relational.MODEL_COLUMNS)).cast("int").alias("n_cols")))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, quartiles, mean, maximum and missing count per development column."""
    dev = analysis(spark, data_dir).dev
    return present(profiling.summary_stats(dev, ["userId", "movieId", "rating", "timestamp"], ["title", "genres"]))


def count_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct movies and users of dev and validation (a null key counts once)."""
    h = analysis(spark, data_dir).holdout
    out = h.groupBy("split").agg(F.count_distinct(F.struct("movieId")).alias("n_movies"),
                                 F.count_distinct(F.struct("userId")).alias("n_users"))
    labels = spark.createDataFrame([("dev",), ("validation",)], "split string")
    return labels.join(out, "split", "left").select(
        "split", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["n_movies", "n_users"]])


def column_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least and greatest rating week and release year of dev."""
    return profiling.column_range(analysis(spark, data_dir).dev, ["date", "released"])


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per rating value in dev."""
    return profiling.value_counts(analysis(spark, data_dir).dev, "rating")


def histogram_by_bins(spark: SparkSession, data_dir: str, bins: int = 40) -> DataFrame:
    """Histogram of dev rating weeks (epoch seconds) in ``bins`` bins centred on multiples of the width."""
    dev = analysis(spark, data_dir).dev
    return present(profiling.histogram(dev, F.unix_seconds("date"), bins=bins))


def histogram_by_width(spark: SparkSession, data_dir: str, width: float = 1) -> DataFrame:
    """Histogram of dev release years with bins ``width`` wide."""
    dev = analysis(spark, data_dir).dev
    return present(profiling.histogram(dev, F.col("released"), width=width))


def genre_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dev ratings per single genre tag."""
    return profiling.genre_rating_counts(analysis(spark, data_dir).dev)


def genre_combo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct training genre combinations containing each tag."""
    return profiling.genre_combo_counts(analysis(spark, data_dir).train)


def sort_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre tags ranked by the number of training combinations containing them."""
    return profiling.sort_by_count(genre_combo_counts(spark, data_dir))


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First six dev rows by userId, movieId."""
    return relational.head_rows(analysis(spark, data_dir).dev, ["userId", "movieId"], 6)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per split: dev, validation, train, test."""
    a = analysis(spark, data_dir)
    return a.ws.table("dataset_profile", lambda: present(_profile(spark, a)))


def _distinct_per_split(splits: DataFrame, key: str, out: str) -> DataFrame:
    """(split, out): distinct non-null ``key`` values per split, dev being train or test.

    One grouped pass per key marks in which splits each value occurs, so no split's
    rows are duplicated and no distinct aggregate expands the table."""
    parts = ["train", "test", "validation"]
    flags = (splits.where(F.col(key).isNotNull()).groupBy(key)
             .agg(*[F.max(F.col("split") == F.lit(p)).alias(p) for p in parts]))
    counts = flags.agg(*[F.count_if(F.col(p)).alias(p) for p in parts],
                       F.count_if(F.col("train") | F.col("test")).alias("dev"))
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(p).alias("split"), F.col(p).alias(out)) for p in ["dev", *parts]])))


def _profile(spark: SparkSession, a: Analysis) -> DataFrame:
    labels = ["dev", "validation", "train", "test"]
    s = a.splits.select("split", "userId", "movieId", "rating", "date", "released")
    # A train or test row also counts for dev (train plus test): it carries both labels
    # into the partial aggregate, so the split table is scanned once.
    label = F.explode(F.when(F.col("split").isin("train", "test"), F.array(F.col("split"), F.lit("dev")))
                      .otherwise(F.array(F.col("split"))))
    base = (s.select(label.alias("split"), "rating", "date", "released").groupBy("split").agg(
                F.count(F.lit(1)).alias("n_rows"), F.avg("rating").alias("mean_rating"),
                F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                F.min("released").alias("first_released"), F.max("released").alias("last_released"))
            .join(_distinct_per_split(s, "userId", "n_users"), "split", "left")
            .join(_distinct_per_split(s, "movieId", "n_movies"), "split", "left"))
    # The median and the commonest rating come from one table of counts; dev is train plus test.
    counts = value_counts(s, "rating", group="split")
    merged: dict = {}
    for v, n in counts.get("train", []) + counts.get("test", []):
        merged[v] = merged.get(v, 0) + n
    counts["dev"] = list(merged.items())
    rows = []
    for g in labels:
        pairs = counts.get(g, [])
        top_rating = max(pairs, key=lambda vn: (vn[1], vn[0]))[0] if pairs else None
        rows.append((g, quantiles_from_counts(pairs, [0.5])[0.5], top_rating))
    medians = spark.createDataFrame(rows, "split string, median_rating double, top_rating double")
    names = spark.createDataFrame([(x,) for x in labels], "split string")
    return (names.join(base, "split", "left").join(medians, "split", "left")
            .select("split", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["n_rows", "n_users", "n_movies"]],
                    "mean_rating", "median_rating", "first_date", "last_date", "first_released",
                    "last_released", "top_rating"))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct users and movies per split (1% standard error)."""
    s = analysis(spark, data_dir).splits
    out = s.groupBy("split").agg(F.approx_count_distinct("userId", 0.01).cast("double").alias("users_est"),
                                 F.approx_count_distinct("movieId", 0.01).cast("double").alias("movies_est"))
    labels = spark.createDataFrame([(x,) for x in SPLITS], "split string")
    return labels.join(out, "split", "left").select("split", "users_est", "movies_est")


def approx_rating_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantile-sketch rating quartiles per split (rank error far below 1%)."""
    s = analysis(spark, data_dir).splits
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], 10000)
    out = s.groupBy("split").agg(q.alias("_q")).select(
        "split", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    labels = spark.createDataFrame([(x,) for x in SPLITS], "split string")
    return labels.join(out, "split", "left").select("split", "q1", "median", "q3")


# Models --------------------------------------------------------------------------------

def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training rating and the number of training rows."""
    train = analysis(spark, data_dir).train
    return present(train.agg(F.avg("rating").alias("mu"), F.count(F.lit(1)).alias("n")))


def effect_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie effect: mean residual rating per training movie."""
    table = analysis(spark, data_dir).unregularized.table("movie")
    return present(table.select("movieId", F.col("b")[0].alias("b"), "n"))


def _regularized_slot(a: Analysis, lam: float) -> tuple[effects.BiasModel, int]:
    """The regularized fit on train at ``lam``: a slot of the tuning fit when ``lam`` is
    on the grid (the same arithmetic as a separate fit), else a fit of its own."""
    model = a.tuned
    for s in range(1, len(model.lams)):
        if model.lams[s] == float(lam):
            return model, s
    return a.regularized([float(lam)]), 0


def effect_shrunk_sum(spark: SparkSession, data_dir: str, lam: float = 5) -> DataFrame:
    """Movie effect shrunk toward zero: residual sum over (n + lam)."""
    model, slot = _regularized_slot(analysis(spark, data_dir), lam)
    return present(model.table("movie").select("movieId", F.col("b")[slot].alias("b"), "n"))


def effect_shrunk_mean(spark: SparkSession, data_dir: str, lam: float = 5) -> DataFrame:
    """Release-year effect of the regularized model: mean residual over (n + lam)."""
    model, slot = _regularized_slot(analysis(spark, data_dir), lam)
    return present(model.table("release").select("released", F.col("b")[slot].alias("b"), "n"))


def join_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test row with its five unregularized effects (null when unseen)."""
    a = analysis(spark, data_dir)
    out = effects.effect_columns(a.unregularized, a.test)
    return present(out.select("userId", "movieId", "rating", *["b_" + e.name for e in effects.FIVE_EFFECTS]))


def _predict(a: Analysis) -> DataFrame:
    scored = effects.predictions(a.unregularized, a.test)
    return scored.select("userId", "movieId", "rating", F.col("pred")[0].alias("pred"))


def predict_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test rating predicted as mu plus the five unregularized effects."""
    return present(_predict(analysis(spark, data_dir)))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted (mu plus movie effect) and observed rating per test row."""
    a = analysis(spark, data_dir)
    scored = effects.predictions(a.unregularized, a.test, upto=1)
    return present(scored.select("userId", "movieId", F.col("pred")[0].alias("pred"), F.col("rating").alias("obs")))


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the five-effect predictions on test; null when any prediction is missing."""
    pred = _predict(analysis(spark, data_dir))
    err = F.col("pred") - F.col("rating")
    out = pred.agg(F.count(F.lit(1)).alias("n_rows"), F.count("pred").alias("_c"), F.avg(err * err).alias("_mse"))
    return present(out.select(F.when(F.col("_c") == F.col("n_rows"), F.sqrt("_mse")).alias("rmse"),
                              "n_rows", (F.col("n_rows") - F.col("_c")).alias("n_unscored")))


def _model_step(spark: SparkSession, data_dir: str, step: int) -> DataFrame:
    scores = analysis(spark, data_dir).prefix_scores
    return present(scores.where(F.col("step") == step)
                   .select("rmse", F.col("n").alias("n_test"), "n_unscored"))


def model_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of predicting the training mean everywhere."""
    return _model_step(spark, data_dir, 1)


def model_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of mu plus the movie effect."""
    return _model_step(spark, data_dir, 2)


def model_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of mu plus movie and user effects."""
    return _model_step(spark, data_dir, 3)


def model_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of mu plus movie, user and genre-combination effects."""
    return _model_step(spark, data_dir, 4)


def model_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE after adding the rating-week effect."""
    return _model_step(spark, data_dir, 5)


def model_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE after adding the release-year effect."""
    return _model_step(spark, data_dir, 6)


def model_regularized(spark: SparkSession, data_dir: str, lam: float = 5) -> DataFrame:
    """Test RMSE of the regularized five-effect model at one lambda."""
    a = analysis(spark, data_dir)
    model, slot = _regularized_slot(a, lam)
    if model is a.tuned:
        scores = a.sweep.where(F.col("lam") == F.lit(float(lam)))
    else:
        scores = effects.sweep_scores(model, a.test)
    return present(scores.select("lam", "rmse", "n_unscored"))


def lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of the regularized model at lambdas 0, 0.5, ..., 10."""
    return present(analysis(spark, data_dir).sweep.select("lam", "rmse", "n_unscored"))


def best_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lambda of least test RMSE (smallest lambda on ties); no row if none scored."""
    a = analysis(spark, data_dir)
    rows = [] if a.best is None else [a.best]
    return present(spark.createDataFrame(rows, "lam double, rmse double"))


def final_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regularized refit on dev at the best lambda, scored on validation."""
    a = analysis(spark, data_dir)
    if a.final_scores is None:
        return spark.createDataFrame([], "lam double, rmse double, n_unscored bigint, n_validation bigint")
    return present(a.final_scores.select("lam", "rmse", "n_unscored", F.col("n").alias("n_validation")))


METHODS = ["model_mean", "model_movie", "model_user", "model_genre", "model_week", "model_release"]


def rmse_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six unregularized test scores and the best regularized one, by step."""
    return present(_leaderboard(spark, analysis(spark, data_dir)))


def _leaderboard(spark: SparkSession, a: Analysis) -> DataFrame:
    names = spark.createDataFrame([(i + 1, m) for i, m in enumerate(METHODS)], "step int, method string")
    prefix = (names.join(a.prefix_scores, "step", "left")
              .select("step", "method", F.lit(None).cast("double").alias("lam"), "rmse", "n_unscored"))
    best = a.best
    if best is None:
        step7 = spark.createDataFrame([(7, "model_regularized", None, None, None)],
                                      "step int, method string, lam double, rmse double, n_unscored bigint")
    else:
        step7 = (a.sweep.where(F.col("lam") == F.lit(best[0]))
                 .select(F.lit(7).alias("step"), F.lit("model_regularized").alias("method"),
                         "lam", "rmse", "n_unscored"))
    return prefix.unionByName(step7)


def effect_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five regularized effects of the final model, keys as text."""
    a = analysis(spark, data_dir)
    if a.final_model is None:
        return spark.createDataFrame([], "effect string, key string, n bigint, b double")
    return present(publish_model(a.ws, a.final_model))


def _scored_validation(a: Analysis) -> DataFrame:
    scored = effects.predictions(a.final_model, a.validation)
    return scored.select("userId", "movieId", "rating", F.col("pred")[0].alias("pred"),
                         (F.col("pred")[0] - F.col("rating")).alias("error"))


def score_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final-model prediction and error for every validation rating."""
    a = analysis(spark, data_dir)
    if a.final_model is None:
        return spark.createDataFrame([], "userId bigint, movieId bigint, rating double, pred double, error double")
    return present(_scored_validation(a))


def error_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final-model validation RMSE per single genre tag."""
    a = analysis(spark, data_dir)
    if a.final_model is None:
        return spark.createDataFrame([], "genre string, n bigint, n_unscored bigint, rmse double")
    scored = effects.predictions(a.final_model, a.validation).select(
        "genres", F.col("pred")[0].alias("pred"), "rating")
    err = F.col("pred") - F.col("rating")
    per_combo = scored.groupBy("genres").agg(
        F.count(F.lit(1)).alias("n"), F.count("pred").alias("c"), F.sum(err * err).alias("sse"))
    tags = profiling.explode_genres(per_combo, ["n", "c", "sse"])
    out = tags.groupBy("genre").agg(F.sum("n").alias("n"), F.sum("c").alias("c"), F.sum("sse").alias("sse"))
    return present(out.select("genre", F.col("n").cast("bigint").alias("n"),
                              (F.col("n") - F.col("c")).cast("bigint").alias("n_unscored"),
                              F.when(F.col("c") > 0, F.sqrt(F.col("sse") / F.col("c"))).alias("rmse")))


def ratings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole analysis: leaderboard plus the final validation score as step 8.

    Writes, in the analysis workspace, the quarantine, the model table, the splits,
    the dataset profile, the lambda sweep and the final effect tables.
    """
    a = analysis(spark, data_dir)
    dataset_profile(spark, data_dir)
    effect_tables(spark, data_dir)
    board = _leaderboard(spark, a)
    if a.final_scores is None:
        step8 = spark.createDataFrame([(8, "final_validation", None, None, None)],
                                      "step int, method string, lam double, rmse double, n_unscored bigint")
    else:
        step8 = a.final_scores.select(F.lit(8).alias("step"), F.lit("final_validation").alias("method"),
                                      "lam", "rmse", "n_unscored")
    return present(a.ws.table("ratings_report", lambda: board.unionByName(step8)))


# Delivered archives ----------------------------------------------------------------------

def _archive_workspace(spark: SparkSession, data_dir: str):
    from rateline.plans.workspace import Workspace
    a = analysis(spark, data_dir)
    return Workspace.for_inputs(spark, [a.tables.archive_lines_path, a.tables.movies_path], {"job": "archives"})


def read_archive_lines(spark: SparkSession, data_dir: str, member: str = archives.RATINGS_MEMBER) -> DataFrame:
    """Every line of one member of all archives, unchanged."""
    return archives.member_lines(analysis(spark, data_dir).tables.archive_lines(), member)


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the archives' four-field ratings lines (bad numbers as null)."""
    return archives.parse_rating_lines(analysis(spark, data_dir).tables.archive_lines())


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient, positional parse of every movies line."""
    return archives.parse_movie_lines(analysis(spark, data_dir).tables.archive_lines())


def replace_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings lines with each '::' replaced by a tab."""
    return archives.replace_delimiter_lines(analysis(spark, data_dir).tables.archive_lines())


def split_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three raw text fields of every movies line."""
    return archives.split_fixed_lines(analysis(spark, data_dir).tables.archive_lines())


def name_and_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named movie fields with the id cast to an integer (null when not a number)."""
    return archives.name_and_cast(archives.split_fixed_lines(analysis(spark, data_dir).tables.archive_lines()))


def archive_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archive data line that yields no valid row, with its reason."""
    lines = analysis(spark, data_dir).tables.archive_lines()
    return _archive_workspace(spark, data_dir).table(
        "archive_quarantine", lambda: archives.archive_quarantine(lines))


def load_archive_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, de-duplicated rating rows of all archives; invalid lines quarantined."""
    lines = analysis(spark, data_dir).tables.archive_lines()
    archive_quarantine(spark, data_dir)
    return _archive_workspace(spark, data_dir).table(
        "archive_ratings", lambda: archives.load_archive_ratings(lines))


def load_archive_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movie table upserted with the latest valid movie line of the archives."""
    a = analysis(spark, data_dir)
    lines = a.tables.archive_lines()
    archive_quarantine(spark, data_dir)
    return _archive_workspace(spark, data_dir).table(
        "archive_movies", lambda: archives.upsert_movies(a.movies(), archives.archive_movie_winners(lines)))


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line, valid-row and quarantine counts per archive member, checked against the README."""
    lines = analysis(spark, data_dir).tables.archive_lines()
    return archives.archive_manifest(lines, archive_quarantine(spark, data_dir))


# Further analysis -----------------------------------------------------------------------

ACTIVITY_BANDS = [(1, 9), (10, 49), (50, 199), (200, None)]


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per user in the model table, with each user's share of all rows.

    Bulk accounts that rate far more than anyone else dominate the user effect and the
    split; this table shows them with their mean rating and active period.
    """
    mi = analysis(spark, data_dir).model_input
    total = mi.count()
    per_user = mi.groupBy("userId").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"),
        F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"))
    return present(per_user.select("userId", "n_ratings", "mean_rating", "first_timestamp", "last_timestamp",
                                   (F.col("n_ratings") / F.lit(max(total, 1))).alias("share")))


def movie_effect_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie of the development set: its ratings, the plain mean-residual effect and
    the final regularized effect, showing how lambda pulls small groups toward zero."""
    a = analysis(spark, data_dir)
    if a.final_model is None:
        return spark.createDataFrame([], "movieId bigint, n bigint, b_unregularized double, b_final double, lam double")
    lam = a.final_model.lams[0]
    table = a.final_model.table("movie")
    b = F.col("b")[0]
    return present(table.select(
        "movieId", "n", (b * (F.col("n") + F.lit(lam)) / F.col("n")).alias("b_unregularized"),
        b.alias("b_final"), F.lit(lam).alias("lam")))


def _band(n: str):
    expr = None
    for lo, hi in ACTIVITY_BANDS:
        label = f"{lo}+" if hi is None else f"{lo}-{hi}"
        cond = F.col(n) >= lo if hi is None else F.col(n).between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def validation_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final-model validation RMSE per band of user activity (the user's development
    ratings: 1-9, 10-49, 50-199, 200+), to show where predictions are weakest."""
    a = analysis(spark, data_dir)
    if a.final_model is None:
        return spark.createDataFrame([], "band string, n_users bigint, n bigint, n_unscored bigint, rmse double")
    activity = a.dev.groupBy("userId").agg(F.count(F.lit(1)).alias("dev_ratings"))
    scored = _scored_validation(a).join(activity, "userId", "left")
    err = F.col("error") * F.col("error")
    out = (scored.withColumn("band", _band("dev_ratings")).groupBy("band")
           .agg(F.count_distinct("userId").alias("n_users"), F.count(F.lit(1)).alias("n"),
                F.count("pred").alias("_c"), F.avg(F.when(F.col("pred").isNotNull(), err)).alias("_mse")))
    return present(out.select("band", "n_users", "n", (F.col("n") - F.col("_c")).alias("n_unscored"),
                              F.when(F.col("_c") > 0, F.sqrt("_mse")).alias("rmse")))


def rating_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final-model validation error per UTC weekday (1 Sunday to 7 Saturday) and hour.

    The model has no time-of-day term. A bucket whose mean error (prediction minus
    rating) stays far from zero shows a pattern such a term could capture; errors near
    zero everywhere say it is not worth adding. At most 168 groups, each partially
    aggregated before the shuffle.
    """
    a = analysis(spark, data_dir)
    if a.final_model is None:
        return spark.createDataFrame([], "weekday int, hour int, n bigint, mean_rating double, "
                                         "n_unscored bigint, mean_error double, rmse double")
    scored = effects.predictions(a.final_model, a.validation).select(
        C.utc_weekday("timestamp").alias("weekday"), C.utc_hour("timestamp").alias("hour"),
        "rating", (F.col("pred")[0] - F.col("rating")).alias("error"))
    out = scored.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"), F.count("error").alias("_c"),
        F.avg("error").alias("mean_error"), F.avg(F.col("error") * F.col("error")).alias("_mse"))
    return present(out.select("weekday", "hour", "n", "mean_rating",
                              (F.col("n") - F.col("_c")).alias("n_unscored"), "mean_error",
                              F.when(F.col("_c") > 0, F.sqrt("_mse")).alias("rmse")))
