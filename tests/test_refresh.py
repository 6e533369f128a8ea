"""The date-partition refresh: reruns change nothing, and only requested dates move."""

import datetime as dt

import expected
from clickfold import jobs


def test_build_refuses_to_overwrite(spark, tmp_path):
    import pytest
    from clickfold.plans.product_fact import write_product_fact

    fact = jobs.product_fact(spark, expected.data_dir("sf0.001"))
    path = str(tmp_path / "fact")
    write_product_fact(fact, path, show=False)
    with pytest.raises(Exception):
        write_product_fact(fact, path, show=False)


def test_date_partitioned_write_makes_one_file_per_small_date(spark, tmp_path):
    from pathlib import Path

    from clickfold.plans.product_fact import write_product_fact

    path = tmp_path / "fact"
    write_product_fact(jobs.product_fact(spark, expected.data_dir("sf0.001")), str(path), show=False)
    per_date = [len(list(d.glob("*.parquet"))) for d in Path(path).iterdir() if d.name.startswith("interaction_date=")]
    assert per_date and max(per_date) == 1
