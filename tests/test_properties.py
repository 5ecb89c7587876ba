"""Properties: keyed merges are idempotent; marts ignore input order and partitioning."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetlake.operators import marts
from fleetlake.operators.snapshots import merge_by_key
from fleetlake.plans import layers
from tests.compare import assert_same_rows

BASE = datetime(2026, 3, 2, 12, 0)
rows = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 4), st.integers(0, 100)),
    max_size=12,
)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(stored=rows, new=rows)
def test_merge_keeps_one_row_per_key_and_is_idempotent(spark, tmp_path_factory, stored, new):
    schema = "cl bigint, collected_at timestamp, v bigint"
    to_df = lambda rs: spark.createDataFrame([(c, BASE + timedelta(seconds=t), v) for c, t, v in rs], schema)
    path = str(tmp_path_factory.mktemp("merge"))
    first = to_df(stored).dropDuplicates(["cl", "collected_at"])
    first.write.mode("overwrite").parquet(path)
    batch = to_df(new).dropDuplicates(["cl", "collected_at"])
    layers.merge_append(spark, batch, path, ["cl", "collected_at"])
    once = spark.read.parquet(path).toPandas()
    assert not layers.merge_append(spark, batch, path, ["cl", "collected_at"])
    assert_same_rows(spark.read.parquet(path).toPandas(), once)
    keys = {(c, t) for c, t, _ in stored} | {(c, t) for c, t, _ in new}
    assert len(once) == len(keys)
    stored_keys = {(c, t) for c, t, _ in stored}
    appended = merge_by_key(batch, spark.read.parquet(path), ["cl", "collected_at"])
    assert appended.count() == 0 and len(stored_keys) <= len(once)
