"""Byte-level BPE (Sennrich et al., 2016) that applies merges to a corpus's distinct words.

Each task deduplicates the words in a corpus shard and concatenates them. An inverted index maps
every adjacent token pair to its positions. Merges are then applied in rank order to all words at
once, and each merge updates only its two neighboring pairs. Documents are reassembled from the
words' tokens within the task, so no shuffle is needed.
"""

import base64
import heapq
from collections import defaultdict
from itertools import count, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.blocks import batch_by_size, map_texts
from tillstream.llm.text import lengths_to_offsets

# Pre-tokenization pattern used by the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Vocabularies are broadcast, so cap their size. The largest public ones have about 250k tokens.
MAX_TOKENS = 2_000_000

SHARD_BYTES = 8 << 20

# Bytes of distinct words per merge batch. The index uses about 30 bytes per input byte.
_MERGE_BATCH_BYTES = 2 << 20
_PAIR_BATCH_SIZE = 1 << 17

# Sentinel for word boundaries and positions consumed by a merge. Never part of a mergeable pair.
_NO_TOKEN = MAX_TOKENS


class _Vocabulary(NamedTuple):
    ranks: dict[bytes, int]
    tokens: pa.Array  # indexed by id, with nulls for unused ids and one trailing null
    pairs: np.ndarray  # sorted keys of all pairs that merge into a token
    merged: np.ndarray  # merged token id for each pair, which is also the merge rank


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file. Each line has a base64-encoded token and its rank, which is also its id."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs: DataFrame,
    ranks: dict[bytes, int],
    pattern: str = SPLIT_PATTERN,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize each row's full ``text``, adding or replacing the ``token_ids`` column.

    No special tokens are used. Null or empty text produces no tokens, and duplicate rows are
    encoded identically. Ties between equal pairs are broken left to right. ``shard_bytes`` does
    not affect the result.
    """
    broadcast_vocab = _broadcast_vocabulary(docs, ranks)

    def encode_shard(texts: list[bytes]) -> pa.Array:
        return _encode(texts, _Vocabulary(*broadcast_vocab.value), pattern)

    ids = map_texts("text", encode_shard, pa.list_(pa.int32()), shard_bytes)
    return docs.withColumn("token_ids", ids)


def decode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode each row's ``token_ids`` to bytes, adding or replacing the ``decoded`` column.

    An empty list decodes to empty bytes. The result is null if the list is null or contains a null
    or unknown id.
    """
    broadcast_vocab = _broadcast_vocabulary(docs, ranks)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return _decode(id_lists, _Vocabulary(*broadcast_vocab.value))

    return docs.withColumn("decoded", F.arrow_udf(decode_batch, "binary")("token_ids"))


def encode_and_decode(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode`, using one Python worker instead of two."""
    broadcast_vocab = _broadcast_vocabulary(docs, ranks)
    return_type = pa.struct({"token_ids": pa.list_(pa.int32()), "decoded": pa.binary()})

    def round_trip(texts: list[bytes]) -> pa.Array:
        vocabulary = _Vocabulary(*broadcast_vocab.value)
        ids = _encode(texts, vocabulary, pattern)
        return pa.StructArray.from_arrays(
            [ids, _decode(ids, vocabulary)], type=return_type
        )

    result = docs.withColumn(
        "token_ids", map_texts("text", round_trip, return_type, SHARD_BYTES)
    )
    return result.withColumns(
        {field.name: F.col("token_ids")[field.name] for field in return_type}
    )


def _broadcast_vocabulary(docs: DataFrame, ranks: dict[bytes, int]) -> Broadcast:
    return docs.sparkSession.sparkContext.broadcast(tuple(_build_vocabulary(ranks)))


def _build_vocabulary(ranks: dict[bytes, int]) -> _Vocabulary:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    token_by_id = {rank: token for token, rank in ranks.items()}
    if not 0 <= min(token_by_id) <= max(token_by_id) < MAX_TOKENS:
        raise ValueError(f"ranks must lie in 0..{MAX_TOKENS - 1}")
    merges = [
        (ranks[token[:split]], ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    # Append a sentinel with the maximum key so that binary search always returns a valid index.
    left, right, merged = np.int32([*merges, (_NO_TOKEN,) * 3]).T
    pairs, key_order = np.unique(_pack_pair_keys(left, right), return_index=True)
    tokens = pa.array(map(token_by_id.get, range(max(token_by_id) + 2)), pa.binary())
    return _Vocabulary(ranks, tokens, pairs, merged[key_order])


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.int64(left) * (_NO_TOKEN + 1) + right


def _encode(texts: list[bytes], vocabulary: _Vocabulary, pattern: str) -> pa.Array:
    splitter = regex.compile(pattern)
    id_by_word = defaultdict(count().__next__)
    doc_word_ids = [
        np.fromiter(
            map(id_by_word.__getitem__, splitter.findall(text, concurrent=False)),
            np.int32,
        )
        for text in (text.decode(errors="replace") for text in texts)
    ]
    batches = batch_by_size(map(str.encode, id_by_word), _MERGE_BATCH_BYTES)
    empty = pa.array([], pa.list_(pa.int32()))
    tokens = pa.concat_arrays(
        [empty, *(_BpeMerger(words, vocabulary).run() for words in batches)]
    )
    ids = [tokens.take(word_ids).flatten() for word_ids in doc_word_ids]
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(row) for row in ids]), pa.concat_arrays(ids)
    )


def _decode(id_lists: pa.Array, vocabulary: _Vocabulary) -> pa.Array:
    unknown_id = len(vocabulary.tokens) - 1

    def decode_row(ids: pa.Array) -> bytes | None:
        ids = ids.fill_null(unknown_id).to_numpy()
        tokens = vocabulary.tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        return pc.binary_join(pa.ListArray.from_arrays([0, len(ids)], tokens), b"")[
            0
        ].as_py()

    texts = [decode_row(ids.values) if ids.is_valid else None for ids in id_lists]
    return pa.array(texts, pa.binary())


class _BpeMerger:
    """Apply BPE merges to words stored as one linked list of tokens, indexed by byte offset."""

    def __init__(self, words: list[bytes], vocabulary: _Vocabulary):
        self.vocabulary = vocabulary
        byte_ids = np.int32([vocabulary.ranks[bytes([byte])] for byte in range(256)])
        self.token = byte_ids[np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)]
        self.gaps = lengths_to_offsets([len(word) + 1 for word in words])

        # An in-vocabulary word becomes a single token, even if no merge sequence produces it.
        whole_word_ids = np.int32(
            [vocabulary.ranks.get(word, _NO_TOKEN) for word in words]
        )
        is_token = whole_word_ids != _NO_TOKEN
        self.token[1:][np.repeat(is_token, np.diff(self.gaps))] = _NO_TOKEN
        self.token[self.gaps[:-1][is_token] + 1] = whole_word_ids[is_token]
        self.token[self.gaps] = _NO_TOKEN

        positions = np.arange(len(self.token), dtype=np.int32)
        self.previous = positions - 1
        self.following = positions + 1
        # The index maps merge ranks to pair positions. Stale entries are not removed when a
        # neighbor changes; ``rank_at`` identifies the entries that are still valid.
        self.index: dict[int, list[np.ndarray]] = {}
        self.pending_ranks: list[int] = []
        self.rank_at = np.full_like(self.token, _NO_TOKEN)
        for start in range(0, len(positions), _PAIR_BATCH_SIZE):
            self._index_pairs(positions[:-1][start : start + _PAIR_BATCH_SIZE])

    def run(self) -> pa.Array:
        """Apply all merges, lowest rank first, and return each word's token ids."""
        while self.pending_ranks:
            rank = heapq.heappop(self.pending_ranks)
            candidates = np.concatenate(self.index.pop(rank))
            if len(left := np.sort(candidates[self.rank_at[candidates] == rank])):
                self._merge(rank, left)
        is_token = self.token != _NO_TOKEN
        word_offsets = is_token.cumsum(dtype=np.int32)[self.gaps]
        return pa.ListArray.from_arrays(word_offsets, self.token[is_token])

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        # In a run of overlapping pairs, such as "aaa", merge every other pair.
        left = positions
        overlaps = _is_contiguous(self.following[positions], positions)
        if overlaps.any():
            indices = np.arange(len(positions))
            left = positions[
                (indices - np.maximum.accumulate(indices * ~overlaps)) % 2 == 0
            ]
        right = self.following[left]
        next_pos = self.following[right]
        adjacent = _is_contiguous(next_pos, left)
        prev_ids = np.where(adjacent, rank, self.token[self.previous[left]])

        # If a merge creates a lower-rank pair, defer the merges to its right until that pair merges.
        preempts = (
            np.minimum(
                self._ranks(prev_ids, rank), self._ranks(rank, self.token[next_pos])
            )
            < rank
        )
        ready = slice(preempts.argmax() + 1 if preempts.any() else None)
        left = left[ready]
        right = right[ready]
        next_pos = next_pos[ready]
        adjacent = adjacent[ready]

        self.token[left] = rank
        self.token[right] = self.rank_at[right] = _NO_TOKEN
        self.following[left], self.previous[next_pos] = next_pos, left
        deferred = positions[positions > right[-1]]
        self._index_pairs(
            np.concatenate([left, self.previous[left[~adjacent]], deferred])
        )

    def _index_pairs(self, left: np.ndarray) -> None:
        self.rank_at[left] = ranks = self._ranks(
            self.token[left], self.token[self.following[left]]
        )
        rank_order = ranks.argsort()[: np.count_nonzero(ranks != _NO_TOKEN)]
        left, ranks = left[rank_order], ranks[rank_order]
        starts = (~_is_contiguous(ranks, ranks)).nonzero()[0]
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), None])
        ):
            if rank not in self.index:
                heapq.heappush(self.pending_ranks, rank)
            self.index.setdefault(rank, []).append(left[start:end])

    def _ranks(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        keys = _pack_pair_keys(left, right)
        idx = self.vocabulary.pairs.searchsorted(keys)
        return np.where(
            self.vocabulary.pairs[idx] == keys, self.vocabulary.merged[idx], _NO_TOKEN
        )


def _is_contiguous(ends: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return a mask of the entries that start where the previous entry ends."""
    mask = np.zeros(len(starts), np.bool_)
    mask[1:] = ends[:-1] == starts[1:]
    return mask
