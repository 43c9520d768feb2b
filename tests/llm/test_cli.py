"""Test the command-line interface for the corpus jobs."""

import pytest
from pyspark.errors import AnalysisException

from tests.compare import to_sorted_rows
from tests.llm.corpus import write_tables
from tillstream.llm.cli import JOBS, main


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    job_lines = map(
        str.split, capsys.readouterr().out.partition("jobs:\n")[2].splitlines()
    )
    assert [words[0] for words in job_lines if len(words) > 3] == [
        job.__name__ for job in JOBS
    ]


def test_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    # The conversation is synthetic test data.
    data_dir = write_tables(
        tmp_path, conversations=[(1, 0, "user", "hi"), (1, 1, "assistant", "ho")]
    )
    argv = ["chat_examples", "--input", data_dir, "--output", f"{tmp_path}/out"]
    main(argv, spark)
    with pytest.raises(AnalysisException, match="already exists"):
        main(argv, spark)
    output_df = spark.read.parquet(argv[-1]).select("text", "loss_start", "loss_end")
    assert [text[start:end] for text, start, end in to_sorted_rows(output_df)] == ["ho"]
