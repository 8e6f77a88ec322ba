from types import SimpleNamespace

import pytest

from claimflow.runtime import collect_bounded, parallel_map, new_scratch_path


def make_fake_session(master: str, **conf: str):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_unique_and_under_configured_checkpoint_dir():
    spark = make_fake_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path = new_scratch_path(spark, "x")
    second_path = new_scratch_path(spark, "x")
    assert (
        first_path.startswith("hdfs:///shared/claimflow/x-")
        and first_path != second_path
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_session(master), "x")


def test_local_session_falls_back_to_default_checkpoint_dir():
    spark = make_fake_session("local[2]")
    assert new_scratch_path(spark, "x").startswith(spark.sparkContext.folder)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rules")) == 3
    with pytest.raises(ValueError, match="at most 3 rules"):
        collect_bounded(spark.range(4), 3, "rules")


def test_parallel_map_preserves_order_and_propagates_errors(spark):
    assert parallel_map(spark, lambda size: spark.range(size).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        parallel_map(spark, lambda x: 1 / x, [1, 0])
