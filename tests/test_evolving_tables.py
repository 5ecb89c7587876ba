"""Tables that gain columns: the schema kept beside them and what readers see."""

import pytest

from fleetlake.sources import lake


def test_tables_gain_columns(spark, tmp_path):
    path = str(tmp_path / "table")
    first = spark.sql("select 1 as id, array(named_struct('a', 1)) as parts, '07' as part_hour")
    second = spark.sql("select 2 as id, array(named_struct('a', 2, 'b', 'x')) as parts, 1.5D as speed, '08' as part_hour")
    for rows in (first, second, first):
        lake.append_evolving(rows, path, ["part_hour"])
    assert spark.read.parquet(f"{path}/_schema").count() == 2  # the third append added nothing
    found = lake.read_evolving(spark, path).select("id", "parts", "speed", "part_hour").orderBy("id").collect()
    assert [(r.id, r.parts[0].a, r.parts[0].b, r.speed, r.part_hour) for r in found] == [
        (1, 1, None, None, "07"), (1, 1, None, None, "07"), (2, 2, "x", 1.5, "08")
    ]
    with pytest.raises(ValueError, match="speed"):
        lake.append_evolving(spark.sql("select 3 as id, 'fast' as speed, '09' as part_hour"), path, ["part_hour"])
    assert lake.read_evolving(spark, path).count() == 3


def test_tables_written_without_a_schema(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.sql("select 1 as id, '07' as part_hour").write.partitionBy("part_hour").parquet(path)
    spark.sql("select 2 as id, 'n' as note, '08' as part_hour").write.mode("append").partitionBy("part_hour").parquet(path)
    assert set(lake.read_evolving(spark, path).columns) == {"id", "note", "part_hour"}
    lake.append_evolving(spark.sql("select 3 as id, true as late, '09' as part_hour"), path, ["part_hour"])
    found = lake.read_evolving(spark, path).select("id", "note", "late", "part_hour").orderBy("id").collect()
    assert [tuple(r) for r in found] == [(1, None, None, "07"), (2, "n", None, "08"), (3, None, True, "09")]


def test_no_file_is_opened_to_plan_a_read(spark, tmp_path):
    path = str(tmp_path / "table")
    lake.append_evolving(spark.range(3), path)
    (tmp_path / "table" / "part-broken.parquet").write_bytes(b"made up for the test: not a Parquet file")
    assert lake.read_evolving(spark, path).columns == ["id"]
    with pytest.raises(Exception, match="(?i)parquet"):
        spark.read.option("mergeSchema", "true").parquet(path).columns
