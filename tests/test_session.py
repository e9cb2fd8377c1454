"""Where jobs put their files: the session's checkpoint folder is honoured, and every run
gets a folder of its own."""

from pageflow.session import checkpoint_dir, new_checkpoint_dir, new_run_dir, warehouse_dir


def test_checkpoint_folder_comes_from_the_session(spark):
    configured = spark.sparkContext.getCheckpointDir()
    assert configured
    assert checkpoint_dir(spark) == configured.rstrip("/")
    assert new_checkpoint_dir(spark, "job").startswith(checkpoint_dir(spark) + "/job/run-")


def test_every_run_gets_its_own_folder(spark, scratch):
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b
    assert a.startswith(warehouse_dir(spark) + "/pageflow/job/run-")
    assert new_run_dir(spark, "job", root=f"{scratch}/outputs").startswith(f"{scratch}/outputs/job/run-")
