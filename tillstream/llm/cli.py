"""Run a corpus job over whole tables, on one machine or through spark-submit on a cluster."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstream.llm import jobs
from tillstream.sources.scratch import write_table

Job = Callable[[SparkSession, str], DataFrame]

JOBS: Sequence[Job] = (
    jobs.page_main_text,
    jobs.url_verdicts,
    jobs.toxicity_scores,
    jobs.secret_spans,
    jobs.deduplicated_lines,
    jobs.simhash_groups,
    jobs.benchmark_overlap,
    jobs.chat_examples,
    jobs.document_tokens,
    jobs.nearest_vectors,
)


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    offered: Sequence[Job] = JOBS,
) -> None:
    """Run the selected job from ``offered`` and write its result as a new Parquet table."""
    jobs_by_name = {job.__name__: job for job in offered}
    summaries = (
        f"  {job.__name__:20}{inspect.getdoc(job).splitlines()[0]}" for job in offered
    )
    parser = argparse.ArgumentParser(
        description=__doc__,
        epilog="\n".join(["jobs:", *summaries]).replace("``", ""),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs_by_name, metavar="JOB")
    parser.add_argument("--input", required=True, help="folder of the corpus tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = (
        spark
        or SparkSession.builder.appName(f"tillstream corpus {args.job}").getOrCreate()
    )
    write_table(jobs_by_name[args.job](spark, args.input), args.output)
