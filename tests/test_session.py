"""Session helpers: cluster sizing and the shared checkpoint folder."""

from starmart.session import PARTITION_BYTES, cluster_conf, scratch_path, shared_dir


def test_cluster_conf_sizes_partitions_from_input():
    conf = cluster_conf(100 * 2**40, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * 2**40 // PARTITION_BYTES
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    small = cluster_conf(10 * 2**20, 64)
    assert int(small["spark.sql.shuffle.partitions"]) == 128


def test_scratch_folders_live_under_the_checkpoint_folder(spark):
    root = shared_dir(spark)
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a.startswith(root) and b.startswith(root) and a != b
