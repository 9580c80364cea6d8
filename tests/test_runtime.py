"""Tests for the shared scratch directory and parallel step execution."""

from types import SimpleNamespace

import pytest

from clickfold import runtime
from clickfold.sources.files import Files


def make_session_without_checkpoint_dir(master: str):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_scratch_folder_is_under_configured_checkpoint_dir():
    session = make_session_without_checkpoint_dir("yarn")
    session.conf[runtime.CHECKPOINT_DIR_KEY] = "hdfs://cluster/shared/"
    assert runtime.new_scratch_folder(session, "store").startswith(
        "hdfs://cluster/shared/clickfold-store-"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.get_shared_folder(make_session_without_checkpoint_dir(master))


def test_local_session_creates_and_reuses_shared_folder():
    session = make_session_without_checkpoint_dir("local[2]")
    assert runtime.get_shared_folder(session) == runtime.get_shared_folder(session)


def test_scratch_scope_removes_only_its_own_files_even_on_failure(spark):
    def stage_file() -> str:
        return runtime.stage_to_parquet(spark.range(3)).inputFiles()[0]

    exists = Files(spark).exists
    unscoped_file = stage_file()
    with runtime.scratch_scope(spark):
        outer_file = stage_file()
        with pytest.raises(KeyError), runtime.scratch_scope(spark):
            inner_files = [
                stage_file(),
                *runtime.run_in_parallel(spark, stage_file, stage_file),
            ]
            raise KeyError
        assert exists(outer_file) and not any(map(exists, inner_files))
    assert exists(unscoped_file) and not exists(outer_file)


def test_parallel_step_error_is_raised_after_other_steps_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_parallel_steps_inherit_caller_job_group(spark):
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert runtime.run_in_parallel(
            spark, lambda: context.getLocalProperty("spark.jobGroup.id")
        ) == ["nightly"]
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
