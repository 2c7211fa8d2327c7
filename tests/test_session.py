from pathlib import Path
from types import SimpleNamespace

import pytest

from feedgauge import session


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    first_path, second_path = (
        session.new_scratch_path(spark, "table") for _ in range(2)
    )
    assert first_path != second_path and Path(first_path).parent == Path(checkpoint_dir)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert session.materialize(spark.range(5)).count() == 5
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1


def test_cached_unpersists_on_exception(spark):
    with pytest.raises(ZeroDivisionError), session.cached(spark.range(5)) as df:
        df.count() / 0
    assert not df.storageLevel.useMemory


def test_run_concurrently_raises_after_remaining_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
