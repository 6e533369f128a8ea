"""The daily run: landing once, refreshing only touched dates, and reports from the stored fact."""

import datetime as dt
from pathlib import Path

import expected

from clickfold import jobs
from clickfold.sources.tables import read_table


def table_files(root):
    return {p: p.stat().st_mtime_ns for p in Path(root).rglob("*.parquet")}


def test_reports_read_the_stored_fact(spark, tmp_path):
    table_dir, path = expected.data_dir("sf0.001"), str(tmp_path / "fact")
    jobs.built_product_fact(spark, table_dir).write.partitionBy("interaction_date").parquet(path)
    want = expected.spark_rows(jobs.action_counts(spark, table_dir))
    spark.conf.set(jobs.STORED_FACT, path)
    try:
        report = jobs.action_counts(spark, table_dir)
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert expected.spark_rows(report) == want and plan.count("FileScan") == 1 and "Join" not in plan
    finally:
        spark.conf.unset(jobs.STORED_FACT)
