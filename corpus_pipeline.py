"""Five-stage pipeline that turns raw documents into training tokens.

Each stage is a function ``(spark, docs, sf_dir) -> DataFrame`` that processes the full output of
the previous stage. ``sf_dir`` is the directory containing the corpus tables. Every stage except
the last preserves the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import cli, decontamination, jobs, line_dedup, simhash, toxicity
from tillstream.llm.tables import read_corpus_table
from tillstream.sources.scratch import materialize


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the corpus labels. Keep null texts."""
    return toxicity.drop_toxic(docs, jobs.train_toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop lines that appear in an earlier document and recompute ``n_chars`` (0 for null text)."""
    deduplicated = line_dedup.deduplicate_lines(docs)
    return deduplicated.withColumn(
        "n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group. Texts with no words form a single group."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap with a benchmark item. Keep null and empty texts."""
    return decontamination.decontaminate(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs (empty for null text) and a digest of the decoded text."""
    return jobs.tokenize_round_trip(docs)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    cli.main(offered=[run])
