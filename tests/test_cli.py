"""The command line lists reports and writes a report's result."""

import expected
from clickfold.__main__ import main, reports


def test_lists_every_report(capsys):
    main(["list"])
    out = capsys.readouterr().out
    assert "segment_kpis" in out and "search_catalog" in out and len(reports()) >= 60


def test_writes_a_report(spark, tmp_path):
    out = str(tmp_path / "stats")
    main(["segment_stats", expected.data_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == 1


def test_explains_a_report(spark, capsys):
    main(["hex_density", expected.data_dir("sf0.001"), "--explain"])
    assert "HashAggregate" in capsys.readouterr().out
