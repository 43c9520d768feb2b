"""Read training corpus tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.sources.files import literal

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<double>",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a Parquet file or directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{literal(data_dir)}/{name}.parquet"
    )
