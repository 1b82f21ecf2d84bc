"""Restartable stages: a completed stage is read back, never rebuilt."""

import tempfile

from rateline.plans.workspace import Workspace, fingerprint


def test_completed_stage_is_reused(spark):
    ws = Workspace(spark, tempfile.mkdtemp(prefix="rateline-ws-"))
    calls = []

    def build():
        calls.append(1)
        return spark.range(5).withColumnRenamed("id", "x")

    first = ws.table("numbers", build)
    second = ws.table("numbers", build)
    assert calls == [1]
    assert sorted(r.x for r in second.collect()) == sorted(r.x for r in first.collect()) == list(range(5))


def test_fingerprint_follows_parameters_and_inputs(spark, sf001):
    inputs = [f"{sf001}/ratings.parquet"]
    assert fingerprint(spark, inputs, {"p": 0.1}) == fingerprint(spark, inputs, {"p": 0.1})
    assert fingerprint(spark, inputs, {"p": 0.1}) != fingerprint(spark, inputs, {"p": 0.2})
    assert fingerprint(spark, inputs, {"p": 0.1}) != fingerprint(spark, [f"{sf001}/movies.parquet"], {"p": 0.1})


def test_partitioned_stage_without_rows_can_be_read(spark, tmp_path):
    ws = Workspace(spark, str(tmp_path))
    for _ in range(2):
        empty = ws.table("none", lambda: spark.createDataFrame([], "x long, split string"), partition_by=["split"])
        assert empty.count() == 0 and empty.columns == ["x", "split"]


def test_an_interrupted_copy_is_not_read(spark, tmp_path):
    ws = Workspace(spark, str(tmp_path))
    spark.range(3).write.parquet(ws.path("numbers") + "/copy-0")  # stopped before its schema file was written
    assert ws.table("numbers", lambda: spark.range(5)).count() == 5


def test_two_runs_at_once_leave_one_readable_stage(spark, tmp_path):
    ws = Workspace(spark, str(tmp_path))

    def overtaken():
        Workspace(spark, str(tmp_path)).table("numbers", lambda: spark.range(5))
        return spark.range(5)

    assert ws.table("numbers", overtaken).count() == 5
    assert ws.table("numbers", overtaken).count() == 5


def test_partitions_written_one_by_one_hold_every_row(spark, tmp_path):
    rows = spark.range(100).selectExpr("id", "if(id % 10 = 0, 'held', 'kept') AS split", "id * 2 AS twice")
    table = Workspace(spark, str(tmp_path)).table("parts", lambda: rows, partition_by=["split"], values=["kept", "held", "none"])
    assert sorted(table.select(*rows.columns).collect()) == sorted(rows.collect())
    assert table.where("split = 'none'").count() == 0
