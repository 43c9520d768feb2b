"""Every job returns the same result when the tasks that read its tables fail and are retried."""

import pytest
from pyspark import TaskContext

from tests.compare import assert_results_equal
from tillstream.llm import jobs
from tillstream.llm.cli import JOBS
from tillstream.llm.tables import read_corpus_table


def read_unreliably(spark, data_dir, name):
    """Read a table so that each task's first attempt fails after emitting all of its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("simulated loss of a task")

    df = read_corpus_table(spark, data_dir, name)
    return df.mapInArrow(fail_first_attempt, df.schema)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_task_retries_do_not_change_results(spark, corpus_dir, monkeypatch, job):
    expected = job(spark, corpus_dir).toArrow()
    monkeypatch.setattr(jobs, "read_corpus_table", read_unreliably)
    assert_results_equal(job(spark, corpus_dir), expected)
