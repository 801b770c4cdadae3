"""Session defaults and the shared folders jobs write under."""

from __future__ import annotations

from quarry.session import checkpoint_root, cut_lineage, job_folder


def test_checkpoint_root_reads_the_session_setting(spark):
    root = checkpoint_root(spark)
    assert root and spark.sparkContext.getCheckpointDir().rstrip("/") == root
    assert job_folder(spark, "tables", "x") == f"{root}/quarry/tables/x"


def test_adaptive_execution_is_on(spark):
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"


def test_cut_lineage_keeps_rows_and_drops_the_plan(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS k").groupBy("k").count()
    cut = cut_lineage(df)
    assert sorted(map(tuple, cut.collect())) == sorted(map(tuple, df.collect()))
    plan = spark.sparkContext._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
        cut._jdf.queryExecution(), "simple")
    assert "Range" not in plan
