"""Jobs that die between their writes, and streams that count from zero again."""

import itertools
import json
import os
import re

import pytest

from fleetlake.plans import  layers
from fleetlake.sources.lake import in_partitions
from fleetlake.sources.tables import read_table, table_path


def dies(*args, **kwargs):
    raise RuntimeError("stopped for the test")


@pytest.mark.parametrize("step", ["append_partitioned", "merge_into_clean", "refresh_marts"])
def test_lake_run_completes_a_failed_one(spark, small_tables, tmp_path, monkeypatch, step):
    responses = read_table(spark, small_tables, "api_responses")
    want = layers.run_lake(spark, responses, str(tmp_path / "clean-run"))
    root = str(tmp_path / "lake")
    with monkeypatch.context() as m:
        m.setattr(layers, step, dies)
        with pytest.raises(RuntimeError):
            layers.run_lake(spark, responses, root)
    got = layers.run_lake(spark, responses, root)
    assert {k: v for k, v in got.items() if k not in ("responses", "accepted")} == {
        k: v for k, v in want.items() if k not in ("responses", "accepted")
    }


def test_many_hours_select_their_partitions(spark):
    hours = [(f"2026-{m:02d}-{d:02d}", f"{h:02d}") for m in range(1, 13) for d in range(1, 29) for h in range(24)]
    rows = spark.createDataFrame([*hours[::100], (None, None), ("2027-01-01", "02")], "part_date string, part_hour string")
    assert rows.where(in_partitions([*hours, (None, None)])).count() == len(hours[::100]) + 1
    assert rows.selectExpr("cast(part_date as date) part_date", "cast(part_hour as int) part_hour").where(
        in_partitions(hours)
    ).count() == len(hours[::100])
