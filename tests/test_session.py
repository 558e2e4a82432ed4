import os

from demandlake.session import RECOMMENDED_CONF, checkpoint_root, scratch_folder


def test_checkpoint_root_comes_from_the_session(spark):
    root = checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert configured and os.path.normpath(root.replace("file:", "")).startswith(
        os.path.normpath(configured.replace("file:", "")).rsplit("/", 1)[0])


def test_scratch_folders_are_new_and_under_the_root(spark):
    a, b = scratch_folder(spark, "x"), scratch_folder(spark, "x")
    assert a != b and not os.path.exists(a.replace("file:", ""))
    assert a.startswith(checkpoint_root(spark))


def test_recommended_settings_keep_adaptive_execution_on():
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.ui.enabled"] == "false"
