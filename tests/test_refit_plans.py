"""What the refit jobs join and shuffle for the rows that they learn from."""

import pytest

from rateline.operators import effects
from rateline.plans import refits


@pytest.fixture
def stored_plans(monkeypatch):
    plans = {}
    write = refits.materialize

    def materialize(df, name="stage"):
        plans[name] = df._jdf.queryExecution().toString()
        return write(df, name)

    monkeypatch.setattr(refits, "materialize", materialize)
    monkeypatch.setattr(effects, "materialize", materialize)
    return plans


def _physical(plan):
    return plan.split("== Physical Plan ==")[1]


def test_trees_join_each_effect_once(spark, sf001, stored_plans):
    refits.tree_model(spark, sf001)
    optimized = stored_plans["tree-cells"].split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert optimized.count("Join LeftOuter") == 5


def test_retraining_rows_keep_users_together(spark, sf001, stored_plans):
    refits.retrain_with_drops(spark, sf001)
    assert "rangepartitioning(userId" in _physical(stored_plans["retraining-rows"])


def test_stepwise_fit_stores_rows_that_met_a_large_effect(spark, stored_plans, monkeypatch):
    rows = spark.range(300).selectExpr("id % 20 AS movieId", "id div 10 AS userId", "string(id % 5) AS genres", "double(id % 9) AS rating", "id % 3 > 0 AS fitted")
    steps, grids = [effects.MOVIE, effects.USER, effects.GENRES], [[0.0, 2.0]] * 3
    want = effects.fit_stepwise(rows, rows.fitted, steps, grids)
    assert not [name for name in stored_plans if name.startswith("left_by")]
    monkeypatch.setattr(effects, "MANY_KEYS", 25)
    assert effects.fit_stepwise(rows, rows.fitted, steps, grids) == want
    assert [name for name in stored_plans if name.startswith("left_by")] == ["left_by_user"]
