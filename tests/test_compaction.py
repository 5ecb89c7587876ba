"""Compaction changes files, never rows: also when it is repeated, dies, or more data comes."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from fleetlake.sources import compaction
from fleetlake.sources.compaction import HourlyTable


def _run(spark, minute, n=10):
    at = F.lit(f"2026-03-02 {minute // 60:02d}:{minute % 60:02d}:00").cast("timestamp")
    return spark.range(n).select(
        (F.col("id") % 7 + minute * 100).alias("v"), F.lit("2026-03-02").alias("part_date"), F.lit(f"{minute // 60:02d}").alias("part_hour"), at.alias("at")
    ).coalesce(1)


def _rows(table):
    return sorted((r.v, r.part_date, r.part_hour) for r in table.read().collect())


def _files(table, hour):
    return table.read().where(F.col("part_hour") == hour).select(F.input_file_name()).distinct().count()


def test_rows_stay_the_same(spark, tmp_path, monkeypatch):
    table = HourlyTable(spark, str(tmp_path / "t"))
    for minute in (0, 5, 10, 60, 65, 125):
        table.append(_run(spark, minute))
    before = _rows(table)
    open_from = datetime(2026, 3, 2, 2, tzinfo=timezone.utc)

    with monkeypatch.context() as m:  # dies before the merged files count
        m.setattr(compaction, "FILE_BYTES", 0)
        with pytest.raises(ZeroDivisionError):
            table.compact(open_from)
    (tmp_path / "t" / "_merged" / "left" / "part_date=2026-03-02" / "part_hour=00").mkdir(parents=True)
    assert _rows(table) == before

    assert table.compact(open_from) == 2
    assert _rows(table) == before  # small files are still there, but not read twice
    assert table.remove_merged() == 5
    assert _rows(table) == before
    assert [_files(table, h) for h in ("00", "01", "02")] == [1, 1, 1]
    assert (table.compact(open_from), table.remove_merged()) == (0, 0)

    table.append(_run(spark, 130))
    assert _files(table, "02") == 2
    assert len(_rows(table)) == len(before) + 10
    assert HourlyTable(spark, table.path).remove_merged() == 0  # files of others are left alone


def test_large_hours_get_several_files(spark, tmp_path, monkeypatch):
    table = HourlyTable(spark, str(tmp_path / "t"))
    for minute in range(0, 20, 5):
        table.append(_run(spark, minute, 500))
    size = sum(f.stat().st_size for f in (tmp_path / "t").rglob("*.parquet"))
    before = _rows(table)
    monkeypatch.setattr(compaction, "FILE_BYTES", size // 2)
    table.compact(datetime(2026, 3, 3, tzinfo=timezone.utc))
    assert _rows(table) == before
    assert 2 <= _files(table, "00") <= 3
