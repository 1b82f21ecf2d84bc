"""Plan shape: no Python worker in the batch jobs, pruned scans, bounded plans."""

from rateline.operators import effects, sampling
from rateline.plans import jobs
from rateline.session import materialize


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_model_table_scan_prunes_columns_and_runs_in_the_jvm(spark, sf001):
    a = jobs.analysis(spark, sf001)
    plan = _plan(a.train.select("userId", "rating"))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<userId:bigint,rating:double>" in plan


def test_fit_plans_stay_small(spark, sf001):
    a = jobs.analysis(spark, sf001)
    model = effects.fit(a.train, effects.REGULARIZED_EFFECTS, effects.LAMBDA_GRID)
    plan = _plan(effects.sweep_scores(model, a.test))
    assert plan.count("Scan ") + plan.count("Scan parquet") < 40
    assert "PythonUDF" not in plan


def test_fitting_joins_the_user_effects_once(spark, sf001):
    stages = {}

    def store(name, df):
        stages[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return materialize(df, name)

    effects.fit(jobs.analysis(spark, sf001).train, effects.REGULARIZED_EFFECTS, [0.0, 2.0], store=store)
    assert [name for name, plan in stages.items() if "_bi_user" in plan] == ["residual_sums"]
    assert [name for name, plan in stages.items() if "rating#" in plan] == ["movie_sums", "user", "residual_sums"]
    joined = _below(stages["residual_sums"], "Join LeftOuter, (userId")
    assert "rating#" in joined and "_bi_movie" not in joined and "_b_movie" not in joined


def _below(plan, node):
    """The lines of a plan's tree under the first node with this text."""
    lines = plan.splitlines()
    start = next(i for i, line in enumerate(lines) if node in line)
    depth = lines[start].index("Join")
    end = next((i for i in range(start + 1, len(lines)) if len(lines[i]) - len(lines[i].lstrip(" :+-")) <= depth), len(lines))
    return "\n".join(lines[start + 1:end])


def test_splitting_scans_its_table_a_fixed_number_of_times(spark, sf001):
    table = jobs.model_input(spark, sf001)
    labelled = sampling.covered_holdout(table, 0.1, 1, "validation", "dev")
    plan = labelled._jdf.queryExecution().optimizedPlan().toString()
    # The table once; the small table of keys that only the sample has once per key.
    assert plan.count("Relation [") == 3 and plan.count("md5(") == 1


def _same_score(a, b):
    # An RMSE is null when some rows could not be scored; both paths must agree on that.
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-9)


def test_wide_lambda_grid_falls_back_to_separate_fits_with_the_same_scores(spark, sf001):
    from rateline.plans.analysis import MAX_SLOTS, Analysis
    folder = sf001
    grid = [i / 4 for i in range(MAX_SLOTS + 4)]
    wide = Analysis(spark, folder, lambdas=grid)
    narrow = Analysis(spark, folder, lambdas=grid[::4])
    assert wide.nested is None and narrow.nested is not None
    wide_sweep = {r.lam: r.rmse for r in wide.sweep.collect()}
    assert set(wide_sweep) == set(grid)
    for r in narrow.sweep.collect():
        assert _same_score(wide_sweep[r.lam], r.rmse)
    narrow_prefix = {r.step: r.rmse for r in narrow.prefix_scores.collect()}
    for r in wide.prefix_scores.collect():
        assert _same_score(narrow_prefix[r.step], r.rmse)
    assert wide.best is not None and narrow.best is not None
    final_wide = wide.final_scores.first()
    refit = Analysis(spark, folder, lambdas=[wide.best[0]])
    assert refit.nested is not None
    assert _same_score(refit.final_scores.first().rmse, final_wide.rmse)


def test_current_ratings_take_one_shuffle_of_the_raw_rows(spark, sf001):
    plan = _plan(jobs.analysis(spark, sf001).latest)
    assert plan.count("Exchange ") == 1 and "Exchange rangepartitioning(userId" in plan


def test_fitting_sums_slots_per_key_and_not_per_combination_of_keys(spark):
    rows = spark.range(400).selectExpr(
        "id % 20 AS movieId", "id div 10 AS userId", "string(id % 5) AS genres", "id % 7 AS date", "id % 4 AS released",
        "double(id % 9) AS rating")
    stored = {}

    def store(name, df):
        stored[name] = materialize(df, name)
        return stored[name]

    effects.fit(rows, effects.REGULARIZED_EFFECTS, [0.0, 2.0], store=store)
    assert stored["residual_sums"].where("_si0 IS NOT NULL").count() == 5 + 7 + 4


def test_predictions_and_scores_join_no_unused_slots(spark, sf001):
    a = jobs.analysis(spark, sf001)
    assert a.unregularized.lams == [0.0]
    assert all(t.where("size(b) != 1").isEmpty() for t in a.unregularized.tables)
    plan = effects.score_table(a.tuned, a.test, sweep_slots=range(len(a.tuned.lams)))._jdf.queryExecution().optimizedPlan().toString()
    assert "rating#" in (joined := _below(plan, "Join LeftOuter, (movieId")) and "b_in" not in joined
