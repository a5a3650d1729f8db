from types import SimpleNamespace

import pytest

from patronage.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    materialize_as_parquet,
    get_checkpoint_dir,
)
from patronage.session import run_parallel_jobs


def test_materialization_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    assert materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert all(
        checkpoint_dir in file
        for file in materialize_as_parquet(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(cluster_session)


def test_parallel_job_failure_is_raised_after_other_jobs_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_parallel_jobs(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
