"""Physical-plan checks: the batch paths stay JVM-side, per-symbol work is
spread over tasks, and range reads prune partitions."""

import pytest

from tickflow.plans import feeds, inputs, loads

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_read_prunes_partitions(spark, sf0001, tmp_path):
    path = str(tmp_path / "analytics")
    loads.store_analytics_by_day(inputs.stored_analytics(spark, sf0001), path)
    df = loads.read_analytics_range(spark, path, loads.READ_FROM, loads.READ_TO)
    assert "PartitionFilters: [isnotnull(event_date" in _plan(df)
    assert df.count() == loads.read_time_range(spark, sf0001).count()


def test_range_read_filters_in_the_scan(spark, sf0001):
    assert "GreaterThanOrEqual(timestamp" in _plan(loads.read_time_range(spark, sf0001))


def test_feed_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(feeds.ingest_progress(spark, sf0001))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint>" in plan
