"""Layer jobs: clean-layer merges, mart refresh and the whole lake refresh."""

import pytest
from pyspark.sql import functions as F

from fleetlake.plans import layers
from fleetlake.sources import lake
from fleetlake.sources.tables import read_table
from tests.compare import assert_same_rows, reference_sql, run_duckdb


def _scalar(df):
    return df


def test_silver_positions_matches_reference_sql(spark, any_tables):
    actual = layers.silver_positions_refresh(spark, any_tables).toPandas()
    expected = run_duckdb(reference_sql("silver_positions_refresh"), any_tables)
    assert_same_rows(_scalar(actual), _scalar(expected))


def test_silver_predictions_matches_reference_sql(spark, tables):
    actual = layers.silver_predictions_refresh(spark, tables).toPandas()
    expected = run_duckdb(reference_sql("silver_predictions_refresh"), tables)
    assert_same_rows(_scalar(actual), _scalar(expected))


def test_clean_rerun_changes_nothing(spark, tables, tmp_path):
    path = str(tmp_path / "clean")
    raw = read_table(spark, tables, "position_snapshots")
    assert layers.refresh_clean_positions(spark, raw, path)
    first = layers.read_clean(spark, path, layers.CLEAN_POSITIONS_SCHEMA).drop("vehicles").toPandas()
    assert not layers.refresh_clean_positions(spark, raw, path)
    second = layers.read_clean(spark, path, layers.CLEAN_POSITIONS_SCHEMA).drop("vehicles").toPandas()
    assert_same_rows(second, first)


def test_clean_merge_keeps_stored_rows_and_null_keys_once(spark, tables, tmp_path):
    path = str(tmp_path / "clean")
    raw = read_table(spark, tables, "position_snapshots")
    early = raw.where(F.col("ingested_at") < F.lit("2026-03-02 15:00:00").cast("timestamp"))
    layers.refresh_clean_positions(spark, early, path)
    stored = layers.read_clean(spark, path, layers.CLEAN_POSITIONS_SCHEMA).select("line_id", "collected_at", "ingested_at")
    layers.refresh_clean_positions(spark, raw, path)
    after = layers.read_clean(spark, path, layers.CLEAN_POSITIONS_SCHEMA)
    assert after.count() == after.select(F.struct("line_id", "collected_at")).distinct().count()
    kept = after.join(stored.withColumnRenamed("ingested_at", "first"), ["line_id", "collected_at"])
    assert kept.where(F.col("ingested_at") != F.col("first")).count() == 0
    assert after.where(F.col("line_id").isNull()).count() == raw.where(F.col("cl").isNull()).select("collected_at").distinct().count()


def test_unreadable_stored_table_fails(spark, tables, tmp_path):
    path = tmp_path / "clean"
    path.mkdir()
    (path / "part-0.parquet").write_bytes(b"not parquet")  # a deliberately corrupted table file
    raw = read_table(spark, tables, "position_snapshots")
    with pytest.raises(Exception):
        layers.refresh_clean_positions(spark, raw, str(path))
