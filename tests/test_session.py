"""Shared working folder resolution."""

from patronage.session import resolve_root, run_folder, shared_root


def test_shared_root_comes_from_session_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert shared_root(spark) == configured.rstrip("/")
    assert resolve_root("/shared/work/", spark.sparkContext) == "/shared/work"


def test_local_session_without_setting_gets_a_checkpoint_folder(spark):
    root = resolve_root(None, spark.sparkContext)
    assert root and root == spark.sparkContext.getCheckpointDir().rstrip("/")


def test_run_folders_are_unique(spark):
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first != second and first.startswith(shared_root(spark) + "/job/")
