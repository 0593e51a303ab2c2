"""Scale settings and size-checked broadcasts."""

from __future__ import annotations
from playmetrics.session import MAX_SHUFFLE_PARTITIONS, scale_conf, sized_broadcast


def test_scale_conf_bounds():
    small = scale_conf(10 * 1024**2, 8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    huge = scale_conf(100 * 1024**4, 8000)
    assert huge["spark.sql.shuffle.partitions"] == str(MAX_SHUFFLE_PARTITIONS)
    assert huge["spark.sql.adaptive.enabled"] == "true"


def test_broadcast_only_within_limit(spark):
    df = spark.range(10).selectExpr("id", "repeat('x', 1000) as text", "array(struct(id, 'y' as b)) as nested")
    hinted = sized_broadcast(df, max_bytes=20_000)
    plain = sized_broadcast(df, max_bytes=10_000)
    assert "ResolvedHint" in hinted._jdf.queryExecution().analyzed().toString()
    assert "ResolvedHint" not in plain._jdf.queryExecution().analyzed().toString()
