"""Shared fixtures for the Spark session and test tables."""

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tests import samples
from tillstream.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    session = (
        # Retry failed tasks once to mimic cluster behavior.
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "3g")
        # Tests run many tiny queries, so the optimizing JIT compiler costs more than it saves.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Results must not depend on the session time zone, so use one with a half-hour offset.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shop_dir() -> str:
    """Directory of realistic retail tables, large enough to evaluate model quality."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of small edge-case tables with ties, boundary values, nulls and unusual text."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in samples.awkward_shop().items():
        samples.add_input_file(data_dir, name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory in which every table exists but is empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        samples.add_input_file(data_dir, name, [])
    return str(data_dir)


@pytest.fixture
def stages_of(spark, tmp_path):
    """Provide a function that runs an action and returns its Spark stage metrics."""
    sc = spark.sparkContext

    def collect_stage_metrics(label, action):
        job_group = f"{tmp_path}/{label}"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        tracker = sc.statusTracker()
        scala_context = sc._jsc.sc()
        scala_context.listenerBus().waitUntilEmpty()
        store = scala_context.statusStore()
        job_ids = tracker.getJobIdsForGroup(job_group)
        stages = []
        for stage_id in {
            sid for job_id in job_ids for sid in tracker.getJobInfo(job_id).stageIds
        }:
            # A full status store evicts skipped stages first. Stages that ran tasks must be present.
            with suppress(Py4JJavaError):
                stages.append(store.lastStageAttempt(stage_id))
        completed_tasks = sum(
            store.job(job_id).numCompletedTasks() for job_id in job_ids
        )
        assert sum(stage.numCompleteTasks() for stage in stages) == completed_tasks
        return stages

    return collect_stage_metrics


@pytest.fixture(scope="module")
def side_by_side(request):
    """Submit a function to a thread pool for each selected case of a parametrized test.

    Tiny Spark jobs spend most of their time waiting, so this speeds up long tests severalfold. The
    result maps each case's parameter values, ordered by parameter name, to its future.
    """
    pool = ThreadPoolExecutor(max_workers=min(os.cpu_count() or 1, 6))

    def submit_cases(test, function):
        cases = [
            item.callspec.params
            for item in request.session.items
            if item.function is test
        ]
        return {
            tuple(case[name] for name in sorted(case)): pool.submit(function, **case)
            for case in cases
        }

    yield submit_cases
    pool.shutdown(cancel_futures=True)
