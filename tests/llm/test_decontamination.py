"""Test suffix-array overlap detection against a brute-force reference implementation."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_results_equal, to_sorted_rows
from tests.llm.corpus import run_duckdb_query, write_tables
from tillstream.llm import jobs
from tillstream.llm.decontamination import decontaminate, find_overlaps
from tillstream.llm.suffixes import build_suffix_array

TWELVE_WORDS = "one two three four five six seven eight nine ten eleven twelve"


def tokenize_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_overlaps(text, items, window):
    words = tokenize_words(text)
    hit_positions = set()
    matches = []
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        candidates = []
        for start in range(len(words)):
            for item_start in range(len(item_words)):
                pairs = [*zip(words[start:], item_words[item_start:]), (0, 1)]
                length = next(n for n, (a, b) in enumerate(pairs) if a != b)
                if length >= min(window, len(item_words)):
                    hit_positions.update(range(start, start + length))
                    candidates.append((-length, start))
        if candidates:
            matches.append((item_id, min(candidates)[1], -min(candidates)[0]))
    return len(words), sorted(hit_positions), matches


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 3]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols)).tolist() == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 200, "benchmark_bytes": 150}])
def test_matches_and_spans_equal_brute_force(spark, sizes):
    rng = random.Random(5)

    def make_text(word_limit):
        return " ".join(rng.choices(["a", "B", "b,", "é"], k=rng.randrange(word_limit)))

    items = [(item_id, make_text(16)) for item_id in range(12)]
    items = [
        (item_id, item)
        for item_id, item in items
        if len(tokenize_words(item)) not in (1, 2)
    ]
    rows = [(make_text(40), "clash") for _ in range(60)]
    docs = spark.createDataFrame(rows, "text string, overlap string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for text, overlap in find_overlaps(
        docs.coalesce(2), benchmark, window=5, **sizes
    ).collect():
        hit_positions = [
            position for span in overlap.spans for position in range(*span)
        ]
        actual = overlap.n_words, hit_positions, sorted(map(tuple, overlap.matches))
        assert actual == brute_force_overlaps(text, items, window=5)
        assert overlap.n_hit == len(hit_positions)
        assert all(a.end < b.start for a, b in zip(overlap.spans, overlap.spans[1:]))


def test_handles_very_long_and_repetitive_items(spark):
    words = [f"w{i}" for i in range(300_000)]
    items = [(1, " ".join(words)), (2, "la " * 40_000 + "end"), (3, TWELVE_WORDS)]
    texts = [
        "see " + " ".join(words),
        " ".join(words[70:9_070]),
        "la " * 90_000 + "end",
    ]
    texts += ["oh " + "la " * 777, TWELVE_WORDS]
    docs = spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(1)
    overlaps = find_overlaps(
        docs, spark.createDataFrame(items, "item_id long, text string")
    )
    assert to_sorted_rows(
        overlaps.selectExpr("doc_id", "overlap.n_hit", "inline(overlap.matches)")
    ) == [
        (0, 300_000, 1, 1, 300_000),
        (1, 9_000, 1, 0, 9_000),
        (2, 90_001, 2, 50_000, 40_001),
        (3, 777, 2, 1, 777),
        (4, 12, 3, 0, 12),
    ]


def test_job_matches_reference_sql(spark, corpus_dir):
    result = jobs.benchmark_overlap(spark, corpus_dir).toArrow()
    assert any(result["contaminated"].to_pylist())
    assert_results_equal(
        result, run_duckdb_query(jobs.BENCHMARK_OVERLAP_SQL, corpus_dir)
    )


def test_job_handles_edge_cases(spark, tmp_path):
    halves = TWELVE_WORDS.partition(" seven")
    texts = [None, "", "?!", TWELVE_WORDS.upper(), halves[0], "".join(halves[1:])]
    texts += ["ÉTÉ chaud", "Été, CHAUD"]
    items = [
        (10, TWELVE_WORDS),
        (9, TWELVE_WORDS),
        (9, TWELVE_WORDS),
        (2, "Été chaud"),
        (3, None),
        (4, "--"),
    ]
    documents = list(enumerate([*texts, "la " * 50_000]))
    data_dir = write_tables(
        tmp_path, documents=documents, benchmark=[*items, (5, "la " * 300)]
    )
    result = jobs.benchmark_overlap(spark, data_dir).toArrow()
    assert [row[2] for row in to_sorted_rows(result)] == [
        0,
        0,
        0,
        12,
        0,
        0,
        0,
        2,
        50_000,
    ]
    assert_results_equal(result, run_duckdb_query(jobs.BENCHMARK_OVERLAP_SQL, data_dir))


def test_drops_only_contaminated_rows(spark):
    clean_rows = [(1, "one two three", "x"), (1, "one two three", "x"), (2, None, None)]
    rows = [*clean_rows, (None, f"so: {TWELVE_WORDS}!", "y"), (1, TWELVE_WORDS, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, overlap string")
    benchmark = spark.createDataFrame(
        [(None, TWELVE_WORDS)], "item_id string, text string"
    )
    assert to_sorted_rows(decontaminate(docs, benchmark)) == clean_rows
    assert decontaminate(docs, benchmark.limit(0)).count() == len(rows)
