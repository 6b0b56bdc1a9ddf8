from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from eventshare import runtime


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert runtime.new_output_path(spark, "store").startswith(
        f"{checkpoint_dir}/store-"
    )
    assert all(
        checkpoint_dir in file for file in runtime.stage(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_only_small_dataframes_are_broadcast(spark):
    df = spark.range(3)
    assert runtime.broadcast_if_small(df, runtime.BROADCAST_ROW_LIMIT + 1) is df
    assert runtime.broadcast_if_small(df, runtime.BROADCAST_ROW_LIMIT) is not df


def test_existing_arrow_batch_limit_is_preserved(spark):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(conf_key, "256k")
    try:
        runtime.limit_arrow_batches(spark, 1 << 20)
        assert spark.conf.get(conf_key) == "256k"
    finally:
        spark.conf.unset(conf_key)


@pytest.mark.parametrize(("earlier", "later"), [(2, 10), (10, 2)])
def test_overlapping_writes_use_highest_writer_limit_and_restore_conf(
    spark, earlier, later
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    session = spark.newSession()
    session.conf.set(conf_key, "7")
    with ExitStack() as first_write:
        first_write.enter_context(runtime.open_files(session, earlier))
        with runtime.open_files(session, later):
            overlap_limit = session.conf.get(conf_key)
            first_write.close()
            second_write_limit = session.conf.get(conf_key)
    assert (overlap_limit, second_write_limit, session.conf.get(conf_key)) == (
        "11",
        str(later + 1),
        "7",
    )
