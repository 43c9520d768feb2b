"""Top-N values in each row of a sparse matrix product, computed in tiles.

Owners are hash-partitioned into blocks and items into shards. Each task gets one block, and one
shard of only the posting lists that the block needs. Sums stay local to the task: only each
owner's top items are shuffled.

Within a tile, lists are scanned in descending weight order until no unseen item can reach the top
N (the threshold algorithm of Fagin, Lotem and Naor, 2001), so an owner is not scored against all
items.
"""

import math
import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.distributed.ranking import limit_per_group

# Sentinel source ID for the posting list that applies to every owner.
COMMON = -1

# These determine a tile's memory usage. A shard is only a few times as large as a block, so only
# a few shard entries are shuffled per block row.
BLOCK_ROWS = 1_000_000
SHARD_ENTRIES = 4_000_000

_INITIAL_DEPTH = 256
_TILE_KEYS = ["block", "shard"]

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def get_top_items_by_sum(
    owner_items: DataFrame,
    entries: DataFrame,
    places: int,
    block_rows: int = BLOCK_ROWS,
    shard_entries: int = SHARD_ENTRIES,
) -> DataFrame:
    """Return ``(owner, item, weight, rank_no)`` for each owner's top ``places`` unowned items.

    ``owner_items`` has distinct ``(owner string, item)`` rows. ``entries`` has a positive integer
    ``weight`` per distinct ``(source, item)``. Items and sources are non-negative bigints. For each
    owner, an item's weight is summed over the sources they own and :data:`COMMON`. Ties are broken
    by the smaller item ID, and tile sizes do not affect the result.

    Both inputs are read several times and should be materialized.
    """
    parallelism = owner_items.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(math.ceil(owner_items.count() / block_rows), parallelism)
    num_shards = max(math.ceil(entries.count() / shard_entries), 1)

    blocked_df = owner_items.select(
        _hash_bucket("owner", num_blocks).alias("block"), "owner", "item"
    )
    source_col = F.explode(F.array("item", F.lit(COMMON))).alias("source")
    sorted_entries = F.sort_array(
        F.collect_list(F.struct(F.expr("-weight AS negated"), "item"))
    )
    postings = (
        entries.groupBy("source", _hash_bucket("item", num_shards).alias("shard"))
        .agg(sorted_entries.alias("list"))
        .select("source", "shard", "list.item", "list.negated")
    )
    tiled_postings = (
        blocked_df.select("block", source_col)
        .distinct()
        .join(postings.hint("merge"), "source")
    )
    shard_ids = F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    tiled_owner_items = blocked_df.select("*", shard_ids).toDF(
        "block", "owner", "held", "shard"
    )

    def score_tile(owned_items: pa.Table, posting_lists: pa.Table) -> pa.Table:
        return _get_top_items_in_tile(owned_items, posting_lists, places)

    tiles = tiled_owner_items.groupBy(*_TILE_KEYS).cogroup(
        tiled_postings.toDF(*tiled_postings.columns).groupBy(*_TILE_KEYS)
    )
    candidates = tiles.applyInArrow(
        score_tile, "owner string, item bigint, weight bigint"
    )
    return limit_per_group(
        candidates, ["owner"], [F.desc("weight"), "item"], places, "rank_no"
    )


def _hash_bucket(column: str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(num_buckets)).cast("int")


def _get_top_items_in_tile(
    owned_items: pa.Table, postings: pa.Table, places: int
) -> pa.Table:
    if not len(owned_items) or not len(postings) or places < 1:
        return pa.schema(
            {"owner": "string", "item": "int64", "weight": "int64"}
        ).empty_table()
    shard = _SparseShard(postings)
    owners = owned_items["owner"].combine_chunks().dictionary_encode()
    codes = owners.indices.to_numpy()
    rows, columns = shard.locate(owned_items["held"].take(np.argsort(codes)))
    spans = pairwise([0, *np.cumsum(np.bincount(codes))])
    items, weights = zip(
        *(shard.best(rows[a:b], columns[a:b], places) for a, b in spans)
    )
    owner = owners.dictionary.take(
        np.repeat(np.arange(len(items)), list(map(len, items)))
    )
    return pa.table(
        {
            "owner": owner,
            "item": np.concatenate(items),
            "weight": np.concatenate(weights),
        }
    )


class _SparseShard:
    """Sorted posting lists stored as a CSR matrix, with a row per source and a column per item."""

    def __init__(self, postings: pa.Table):
        self.sources = postings["source"].combine_chunks()
        self.common = self.sources.index(COMMON).as_py() % (len(postings) + 1)
        items = pc.list_flatten(postings["item"]).to_numpy()
        self.items, self.columns = np.unique(items, return_inverse=True)
        self.weights = -pc.list_flatten(postings["negated"]).to_numpy()
        lengths = pc.list_value_length(postings["item"]).to_numpy()
        cells = (
            np.repeat(np.arange(len(postings)) * len(self.items), lengths)
            + self.columns
        )
        self.position_of_cell = np.argsort(cells)
        self.cells = cells[self.position_of_cell]
        # An empty sentinel row and column represent sources and items missing from the shard.
        self.starts = np.cumsum(np.concatenate([[0], lengths, [0]]))
        self.sums = np.zeros(len(self.items) + 1, np.int64)

    def locate(self, item_ids: pa.ChunkedArray) -> list[np.ndarray]:
        """Return the row and column indices of the given items."""
        return [
            pc.index_in(item_ids, known_ids)
            .fill_null(len(known_ids))
            .to_numpy()
            .astype(np.int64)
            for known_ids in (self.sources, pa.array(self.items))
        ]

    def best(
        self, rows: np.ndarray, excluded_cols: np.ndarray, places: int
    ) -> tuple[np.ndarray, ...]:
        """Return the top non-excluded items and their sums over ``rows`` and the common list."""
        rows = np.append(rows, self.common)
        starts = self.starts[rows]
        ends = self.starts[rows + 1]
        depth = _INITIAL_DEPTH
        while True:
            cutoffs = np.minimum(starts + depth, ends)
            candidates, sums = self._sum_between(starts, cutoffs, excluded_cols)
            has_more = cutoffs < ends
            next_offsets = cutoffs[has_more]
            threshold = self.weights[next_offsets].sum()
            # Unseen items score at most the threshold. To tie it, they can't precede any next item.
            wins_ties = candidates < self.columns[next_offsets].max(initial=0)
            can_stop = (
                not threshold
                or np.count_nonzero(sums + wins_ties > threshold) >= places
            )
            if len(candidates) > places:
                can_reach_top_n = (
                    sums + threshold >= np.partition(sums, -places)[-places]
                )
                candidates = candidates[can_reach_top_n]
                sums = sums[can_reach_top_n]
            # With more candidates than the scan depth, a deeper scan is cheaper than random access.
            if can_stop and (len(candidates) <= depth or not threshold):
                break
            depth *= 4
        sums += self._sum_from(rows[has_more], next_offsets, candidates)
        top_indices = np.argsort(-sums, kind="stable")[:places]
        return self.items[candidates[top_indices]], sums[top_indices]

    def _sum_between(
        self, starts: np.ndarray, cutoffs: np.ndarray, excluded_cols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, non-excluded columns in the given offset ranges, and their sums."""
        lengths = cutoffs - starts
        offsets = np.repeat(cutoffs - lengths.cumsum(), lengths)
        offsets += np.arange(len(offsets))
        candidates = self.columns[offsets]
        np.add.at(self.sums, candidates, self.weights[offsets])
        self.sums[excluded_cols] = 0
        candidates.sort()
        keep_mask = self.sums[candidates] > 0
        keep_mask[1:] &= candidates[1:] != candidates[:-1]
        candidates = candidates[keep_mask]
        sums = self.sums[candidates]
        self.sums[candidates] = 0
        return candidates, sums

    def _sum_from(
        self, rows: np.ndarray, cutoffs: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Sum each column's remaining weights in ``rows``, starting at ``cutoffs``."""
        target_cells = rows[:, None] * len(self.items) + columns
        indices = np.minimum(self.cells.searchsorted(target_cells), len(self.cells) - 1)
        offsets = self.position_of_cell[indices]
        is_unread_match = (self.cells[indices] == target_cells) & (
            offsets >= cutoffs[:, None]
        )
        return (self.weights[offsets] * is_unread_match).sum(axis=0)
