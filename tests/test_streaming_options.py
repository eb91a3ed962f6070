"""Topic reader settings and exactly-once batch folders."""

from roadlens.streaming.batches import read_batches, write_batch


def test_retried_batch_replaces_its_rows(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.range(5).toDF("x")
    write_batch(df, path, 0)
    write_batch(df, path, 1)
    write_batch(df.limit(2), path, 1)
    assert read_batches(spark, path).count() == 7


def test_scale_settings_bound_partition_size():
    from roadlens.session import scale_settings

    s = scale_settings(100 * 1024**4)
    assert int(s["spark.sql.shuffle.partitions"]) == 409600
    assert s["spark.sql.adaptive.enabled"] == "true"
    assert int(scale_settings(1)["spark.sql.shuffle.partitions"]) == 8
