"""Streaming jobs equal their batch forms, however the input is split and restarted."""

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import expected
from clickfold import jobs
from clickfold.operators import segments as seg
from clickfold.plans.fact_schema import PRODUCT_FACT_SCHEMA
from clickfold.plans.product_fact import read_product_fact
from clickfold.schemas import TABLE_SCHEMAS
from clickfold.sources.tables import read_table
from clickfold.streaming import facts, hourly, segment_kpis
from clickfold.streaming.sources import read_stream

CHUNKS = 3


def _stage(source: Path, target: Path, name: str, chunk: int) -> None:
    """Copy one arrival-ordered slice of a table into the streamed table folder."""
    table = pq.read_table(source / f"{name}.parquet")
    size = -(-table.num_rows // CHUNKS)
    folder = target / f"{name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(table.slice(chunk * size, size), folder / f"part-{chunk}.parquet")


def _run(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        assert q.exception() is None


@pytest.fixture(scope="module")
def source():
    return Path(expected.data_dir("sf0.01"))


def test_product_fact_stream_with_restart(spark, source, tmp_path):
    src = tmp_path / "src"
    for name in facts.PRODUCT_TABLES:
        _stage(source, src, name, 0)
    out, ck = str(tmp_path / "fact"), str(tmp_path / "ck")
    _run(facts.start_product_fact(facts.product_streams(spark, str(src), max_files=1), out, ck))
    for chunk in range(1, CHUNKS):
        for name in facts.PRODUCT_TABLES:
            _stage(source, src, name, chunk)
    _run(facts.start_product_fact(facts.product_streams(spark, str(src), max_files=1), out, ck))
    got = expected.spark_rows(read_product_fact(spark, out))
    assert got == expected.spark_rows(jobs.product_fact(spark, str(source)))

    # the KPIs kept from the fact stream, also run in two parts, equal the batch KPIs
    segments, brand, category = (read_table(spark, str(source), n) for n in ("saved_segment", "brand", "category"))
    rules = seg.segment_rules(segments, brand, category)
    grain, gck = str(tmp_path / "grain"), str(tmp_path / "gck")
    stream = spark.readStream.schema(PRODUCT_FACT_SCHEMA).option("maxFilesPerTrigger", "1").parquet(out)
    _run(segment_kpis.start_segment_grain(stream, rules, grain, gck))
    streamed = expected.spark_rows(segment_kpis.read_segment_kpis(spark, grain, segments))
    assert streamed == expected.spark_rows(jobs.segment_kpis(spark, str(source)))


def test_hourly_counts_with_restart(spark, source, tmp_path):
    src = tmp_path / "src"
    _stage(source, src, "product_event", 0)
    changes, ck = str(tmp_path / "changes"), str(tmp_path / "ck")
    _run(hourly.start_hourly_actions(read_stream(spark, str(src), "product_event", 1), changes, ck))
    for chunk in range(1, CHUNKS):
        _stage(source, src, "product_event", chunk)
    _run(hourly.start_hourly_actions(read_stream(spark, str(src), "product_event", 1), changes, ck))
    got = expected.spark_rows(hourly.read_hourly_actions(spark, changes))
    want = expected.spark_rows(hourly.hourly_counts(read_table(spark, str(source), "product_event")))
    assert got == want


def _arrive(spark, src, name, *event_ids, **values):
    """Add one file with a row for each of the event ids to a streamed table."""
    schema = TABLE_SCHEMAS[name]
    now = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)
    rows = [tuple({"root_id": i, "root_tstamp": now, **values}.get(f.name, "" if f.name.startswith("schema_") else None) for f in schema)
            for i in event_ids]
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{src}/{name}.parquet")


def test_late_and_repeated_rows_need_no_state_in_memory(spark, tmp_path):
    src, out, ck = (str(tmp_path / n) for n in ("src", "fact", "ck"))

    def run():
        query = facts.start_product_fact(facts.product_streams(spark, src), out, ck)
        _run(query)
        assert all(not p.stateOperators for p in query.recentProgress)
        return expected.spark_rows(read_product_fact(spark, out))

    for name in facts.PRODUCT_TABLES:
        _arrive(spark, src, name, *(("a", "b") if name != "geo_context" else ("a",)))
    assert run().total() == 1
    _arrive(spark, src, "geo_context", "b", "b", latitude=1.0)  # a late partner, twice
    assert run().total() == 3
    _arrive(spark, src, "user_entity", "b", "c", user_id="7")   # one more user row doubles the event
    _arrive(spark, src, "product_event", "a")
    rows = run()
    assert rows.total() == 6
    assert rows == expected.spark_rows(jobs.product_fact(spark, src))

    # a stop after the rows were written, but before the batch was marked as done
    last = max((p for p in Path(ck, "commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    last.unlink()
    (last.parent / f".{last.name}.crc").unlink(missing_ok=True)
    assert run() == rows


def test_segment_counts_of_one_customer_add_up_over_batches(spark, source, tmp_path):
    fact = jobs.product_fact(spark, str(source)).where("user_id = '100'").limit(400).localCheckpoint()
    for _ in range(2):
        fact.coalesce(1).write.mode("append").parquet(str(tmp_path / "fact"))
    segments, brand, category = (read_table(spark, str(source), n) for n in ("saved_segment", "brand", "category"))
    rules = seg.segment_rules(segments, brand, category)
    stream = spark.readStream.schema(PRODUCT_FACT_SCHEMA).option("maxFilesPerTrigger", "1").parquet(str(tmp_path / "fact"))
    query = segment_kpis.start_segment_grain(stream, rules, str(tmp_path / "grain"), str(tmp_path / "ck"))
    _run(query)
    assert all(not p.stateOperators for p in query.recentProgress)
    want = seg.segment_kpis(seg.match_segments(fact.union(fact), rules), segments)
    assert (expected.spark_rows(segment_kpis.read_segment_kpis(spark, str(tmp_path / "grain"), segments))
            == expected.spark_rows(want))
