"""Test that line deduplication keeps a line only in the first document that contains it."""

import random

from tests.compare import assert_results_equal, to_sorted_rows
from tests.llm.corpus import run_duckdb_query, uses_python, write_tables
from tillstream.llm import jobs
from tillstream.llm.line_dedup import deduplicate_lines, build_keep_bitmaps

DUPLICATE_LINE = "a line that repeats"


def test_job_matches_reference_sql_without_python_udfs(spark, corpus_dir):
    result = jobs.deduplicated_lines(spark, corpus_dir)
    assert not uses_python(result)
    assert_results_equal(
        result, run_duckdb_query(jobs.DEDUPLICATED_LINES_SQL, corpus_dir)
    )


def test_job_handles_edge_cases_and_skewed_line_frequencies(spark, tmp_path):
    rng = random.Random(1)
    lines = [DUPLICATE_LINE] * 8 + [
        f" \t{DUPLICATE_LINE.upper()}\r",
        f"\u00a0{DUPLICATE_LINE}",
    ]
    lines += ["", "123456789", "🙂" * 9, "🙂" * 10]
    lines += ["ÉTÉ is not été", "été is not été", "Été IS not été", "Été is NOT été"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(1, 9))) for _ in range(1500)]
    texts += [
        None,
        "",
        "\n",
        "\n".join(rng.choices(lines, k=20_000)),
        "\n".join([DUPLICATE_LINE] * 64),
    ]
    doc_ids = rng.sample(range(-5, 10_000), len(texts))
    data_dir = write_tables(tmp_path, documents=list(zip(doc_ids, texts)))
    expected = run_duckdb_query(jobs.DEDUPLICATED_LINES_SQL, data_dir)
    assert_results_equal(jobs.deduplicated_lines(spark, data_dir), expected)


def test_bitmaps_store_only_64_bit_words_with_dropped_lines(spark):
    long_text = "\n".join(
        DUPLICATE_LINE if line_no in (1, 191) else "short" for line_no in range(300)
    )
    docs = spark.createDataFrame(
        [(1, DUPLICATE_LINE), (2, long_text), (3, "short")], "doc_id long, text string"
    )
    [bitmap] = build_keep_bitmaps(docs).collect()
    assert (bitmap.doc_id, bitmap.n_dropped, bitmap.keep) == (
        2,
        2,
        {0: ~2, 2: 2**63 - 1},
    )


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    cases = [
        (None, DUPLICATE_LINE, DUPLICATE_LINE),
        (
            1,
            f"{DUPLICATE_LINE}\n{DUPLICATE_LINE}",
            f"{DUPLICATE_LINE}\n{DUPLICATE_LINE}",
        ),
        (1, DUPLICATE_LINE, DUPLICATE_LINE),
        (2, f"x\n{DUPLICATE_LINE}", "x"),
        (2, f"x\n{DUPLICATE_LINE}", "x"),
        (2, f"{DUPLICATE_LINE}\ny", "y"),
        (3, DUPLICATE_LINE, ""),
        (4, None, None),
    ]
    schema = "doc_id long, text string, keep int, row string"
    docs, expected = (
        spark.createDataFrame(
            [(row[0], row[text_index], 7, "r") for row in cases], schema
        )
        for text_index in (1, 2)
    )
    assert to_sorted_rows(deduplicate_lines(docs)) == to_sorted_rows(expected)
