import threading

import pytest

from coldshelf.jobs.drills import InjectedFailure
from coldshelf.jobs.journal import RootBusyError, Run, abandon_run, open_run, unlock_run
from coldshelf.sources.scratch import create_scratch_folder


def simulate_interrupted_run(root, job="archive"):
    with pytest.raises(InjectedFailure), open_run(root, job, {"day": 1}) as run:
        run.remember("choice", lambda: "first")
        raise InjectedFailure


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    assert create_scratch_folder(spark, "x").location.startswith(
        f"file:{spark.conf.get('spark.checkpoint.dir')}/"
    )
