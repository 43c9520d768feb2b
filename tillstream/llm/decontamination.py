"""Benchmark decontamination with suffix arrays over the training text (Lee et al., 2022).

Each task builds a word-level suffix array for a corpus shard and binary-searches it for every
suffix of every benchmark item. This finds each suffix's longest exact match and all its locations.
The benchmark is broadcast, so the training text is never shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterator
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.blocks import BLOCK_BYTES, collect_in_blocks, map_texts
from tillstream.llm.suffixes import SuffixIndex
from tillstream.llm.text import lengths_to_offsets, split_words
from tillstream.sources.scratch import materialize

WINDOW_WORDS = 10

_SUFFIXES_PER_SEARCH = 1 << 18
_SPAN = pa.struct({"start": pa.int64(), "end": pa.int64()})


class _BenchmarkItems(NamedTuple):
    """Benchmark items concatenated into one word sequence.

    For the suffix starting at each word, ``item`` is its item index, ``words_left`` its length and
    ``window`` its minimum match length.
    """

    ids: list
    vocabulary: pa.Array
    codes: np.ndarray
    item: np.ndarray
    words_left: np.ndarray
    window: np.ndarray


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = BLOCK_BYTES,
    benchmark_bytes: int = 32 << 20,
) -> DataFrame:
    """Match each ``text`` against ``benchmark (item_id, text)``, adding or replacing ``overlap``.

    A match must span at least ``window`` words, or the entire item if the item is shorter.
    ``overlap`` is a struct with these fields, using zero-based, end-exclusive word offsets:

    * ``n_words`` and ``n_hit``: the total word count and the number of words covered by a match.
    * ``spans (start, end)``: the maximal runs of matched words.
    * ``matches (item_id, start, length)``: each item's longest match, taking the earliest on ties.

    Null and empty texts have no words and match nothing. Rows are evaluated independently of their
    ids. Benchmark rows are deduplicated, and a null ``item_id`` is reported as null.

    A benchmark larger than ``benchmark_bytes`` is broadcast in blocks of that size, with one pass
    over the corpus per block. Neither ``shard_bytes`` nor ``benchmark_bytes`` affects the result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    items = benchmark.select("item_id", F.col("text").cast("binary")).dropna(
        subset="text"
    )
    search_cols = (
        _build_search_column(docs.sparkSession, block, window, shard_bytes)
        for block in collect_in_blocks(items, F.length("text"), benchmark_bytes)
    )
    result = docs.withColumn("overlap", F.array(next(search_cols)))
    for search_col in search_cols:
        result = materialize(result).withColumn(
            "overlap", F.concat("overlap", F.array(search_col))
        )
    merged_overlap = F.struct(
        F.col("overlap.n_words")[0].alias("n_words"),
        _merge_spans(F.flatten("overlap.spans")).alias("spans"),
        F.flatten("overlap.matches").alias("matches"),
    )
    zero = F.lit(0).cast("bigint")
    n_hit = F.aggregate(
        "overlap.spans", zero, lambda acc, span: acc + span.end - span.start
    )
    result = result.withColumn("overlap", merged_overlap)
    return result.withColumn("overlap", F.col("overlap").withField("n_hit", n_hit))


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows in which :func:`find_overlaps` finds a match, leaving the rest unchanged."""
    overlaps = find_overlaps(
        docs.select(F.struct("*").alias("row"), "text"), benchmark, window
    )
    return overlaps.filter(F.size("overlap.matches") == 0).select("row.*")


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans.

    Starts and ends are sorted independently. A gap exists wherever an end precedes the next start.
    """

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds.starts, bounds.ends
        return F.zip_with(
            F.filter(
                starts,
                lambda start, i: F.coalesce(F.get(ends, i - 1) < start, F.lit(True)),
            ),
            F.filter(
                ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
            ),
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    bounds = F.struct(
        *(F.sort_array(spans[name]).alias(f"{name}s") for name in ("start", "end"))
    )
    # Pass the bounds as a lambda argument so they are sorted once rather than once per span.
    return F.transform(F.array(bounds), merge_sorted_bounds)[0]


def _build_search_column(
    spark: SparkSession, block: pa.Table, window: int, shard_bytes: int
) -> Column:
    words = split_words(block["text"].to_pylist())
    lengths = words.counts()
    item_idx = np.repeat(np.arange(len(lengths)), lengths)
    suffix_info = (
        item_idx,
        lengths.cumsum()[item_idx] - np.arange(len(item_idx)),
        lengths.clip(max=window)[item_idx],
    )
    items = (
        block["item_id"].to_pylist(),
        words.vocabulary,
        words.codes,
        *np.int32(suffix_info),
    )
    broadcast_items = spark.sparkContext.broadcast(items)

    def search_shard(texts: list[bytes]) -> list[dict]:
        return _find_shard_overlaps(texts, _BenchmarkItems(*broadcast_items.value))

    match_type = pa.struct(
        {"item_id": block["item_id"].type, "start": pa.int64(), "length": pa.int64()}
    )
    fields = {
        "n_words": pa.int64(),
        "spans": pa.list_(_SPAN),
        "matches": pa.list_(match_type),
    }
    return map_texts("text", search_shard, pa.struct(fields), shard_bytes)


def _find_shard_overlaps(texts: list[bytes], items: _BenchmarkItems) -> list[dict]:
    # Terminate each document with a unique sentinel so matches cannot cross document boundaries.
    words = split_words(texts)
    counts = words.counts()
    symbols = np.insert(
        words.codes, counts.cumsum(), len(words.vocabulary) + np.arange(len(texts))
    )
    doc_starts = lengths_to_offsets(counts + 1)
    shard_codes = (
        pc.index_in(items.vocabulary, words.vocabulary).fill_null(-1).to_numpy()
    )
    query_codes = shard_codes[items.codes]

    results = [
        {"n_words": count, "spans": [], "matches": []} for count in counts.tolist()
    ]
    coverage_deltas = np.zeros(len(symbols), np.int64)
    for item, starts, lengths in _find_matches_by_item(
        SuffixIndex(symbols), query_codes, items
    ):
        coverage_deltas[starts] += 1
        np.subtract.at(coverage_deltas, starts + lengths, 1)
        longest_first = np.lexsort((starts, -lengths))
        doc_indices = np.searchsorted(doc_starts, starts[longest_first], "right") - 1
        for doc_idx, first_idx in zip(*np.unique(doc_indices, return_index=True)):
            longest_idx = longest_first[first_idx]
            match = (
                items.ids[item],
                starts[longest_idx] - doc_starts[doc_idx],
                lengths[longest_idx],
            )
            results[doc_idx]["matches"].append(match)

    spans = np.flatnonzero(
        np.diff(coverage_deltas.cumsum() > 0, prepend=False)
    ).reshape(-1, 2)
    for doc_idx, span in zip(
        np.searchsorted(doc_starts, spans[:, 0], "right") - 1, spans
    ):
        results[doc_idx]["spans"].append(tuple(span - doc_starts[doc_idx]))
    return results


def _find_matches_by_item(
    index: SuffixIndex, query_codes: np.ndarray, items: _BenchmarkItems
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each matching item's index, its match positions and the longest match length at each."""
    batch_starts = np.unique(
        np.searchsorted(items.item, items.item[::_SUFFIXES_PER_SEARCH])
    )
    for batch in starmap(slice, pairwise([*batch_starts, None])):
        hits = index.search(
            query_codes[batch], items.window[batch], items.words_left[batch]
        )
        lcp = index.common_prefixes(hits[:, 1:3])
        matched_items, item_starts = np.unique(
            items.item[batch][hits[:, 0]], return_index=True
        )
        for item, item_hits in zip(
            matched_items, np.split(hits[:, 1:], item_starts[1:])
        ):
            slots, lengths = _find_longest_match_per_slot(item_hits, lcp)
            yield item, index.suffixes[slots], lengths


def _find_longest_match_per_slot(
    hits: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array slots matching one item's windows, and their longest match lengths.

    The windows' slot ranges are either identical or disjoint. A suffix's longest match propagates
    to other slots, capped by their longest common prefix (LCP) with the slot of that match.
    """
    low, high, best_slot, best_length = hits.T
    low, first_indices = np.unique(low, return_index=True)
    widths = high[first_indices] - low
    slots = np.arange(widths.sum()) + np.repeat(
        low - lengths_to_offsets(widths)[:-1], widths
    )
    lengths = np.zeros_like(slots)
    np.maximum.at(lengths, np.searchsorted(slots, best_slot), best_length)
    step, lcp = 1, lcp[slots[1:]]
    while step < widths.max():
        left, right = lengths[:-step], lengths[step:]
        np.maximum(right, np.minimum(left, lcp), out=right)
        np.maximum(left, np.minimum(right, lcp), out=left)
        step, lcp = 2 * step, np.minimum(lcp[:-step], lcp[step:])
    return slots, lengths
