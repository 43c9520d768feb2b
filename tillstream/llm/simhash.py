"""SimHash near-duplicate detection (Charikar, 2002) using Golay-code fuzzy hashing.

The perfect (23, 12) Golay code decodes any 23-bit segment to one of 4,096 codewords. A segment's
keys are the codewords decoded from the segment and its 23 one-bit neighbours, giving either one or
six distinct keys. Segments within Hamming distance 2 have a common neighbour and so share a key.

Each fingerprint is indexed in four hash tables, each keyed by an exact 16-bit quarter combined
with the keys of the following 23-bit segment. With up to three differing bits, at least one quarter
matches exactly. If its segment contains all three differences, there is another matching quarter
whose segment does not. There are therefore no false negatives, while fewer than one in two million
unrelated pairs collide.

Near-duplicates, or billions of unrelated texts, can still cause key skew. Oversized buckets are
split on progressively more bits, using the same pigeonhole argument, until all fit the size limit.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.distributed.graph import connected_components
from tillstream.distributed.joins import lookup_join
from tillstream.llm.blocks import batch_by_size, map_texts
from tillstream.llm.text import lengths_to_offsets
from tillstream.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42

# The Golay code's generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
_SEGMENT_BITS = 23
_CHECK_BITS = 11
_INDEX_BITS = 12
_QUARTER_BITS = 16

# Pigeonhole principle: near-duplicate fingerprints split into this many parts match in at least one.
_PARTS = MAX_DISTANCE + 1

# A bucket is identified by the mask of bits its members share and by a key.
_BUCKET = ["equal_bits", "key"]

_SHINGLES_AT_ONCE = 1 << 16
_LINKS_AT_ONCE = 1 << 20
_LINKS = "a bigint, b bigint"


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return ``(doc_id, fingerprint)`` for each row, with the SimHash as a signed 64-bit integer.

    Text is ASCII-lowercased and split on ASCII whitespace. A fingerprint bit is set if it is set
    in more than half of the shingles' XXH64 hashes. Text shorter than ``shingle_words`` forms a
    single shingle. Text that is null or contains no words has fingerprint 0.
    """

    def fingerprint_batch(texts: list[bytes]) -> list[int]:
        return [_compute_fingerprint(text, shingle_words) for text in texts]

    return docs.select(
        "doc_id", map_texts("text", fingerprint_batch, pa.int64()).alias("fingerprint")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each row of ``docs (doc_id, text)``.

    See :func:`fingerprints` and :func:`group_fingerprints`. Null and empty texts form one group.
    """
    return group_fingerprints(
        materialize(fingerprints(docs, shingle_words)), max_distance
    )


def group_fingerprints(
    prints: DataFrame, max_distance: int = MAX_DISTANCE, bucket_size: int = 1024
) -> DataFrame:
    """Add ``component_id``, the smallest integer ``doc_id`` in each row's connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Rows with the
    same id are treated as one document and share a component. Rows with a null id add no edges and
    get a null component. ``prints`` is read twice and should be materialized.

    Fingerprints are deduplicated, then compared in buckets of at most ``bucket_size``, which does
    not affect the result. Tasks emit only a spanning forest of their matches, so large groups
    avoid both all-pairs comparison and all-pairs output. No join is broadcast because both sides
    grow with the corpus.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the keys find every link only up to {MAX_DISTANCE} differing bits"
        )
    if bucket_size < 1 << MAX_DISTANCE:
        raise ValueError(
            f"buckets cannot be split to fewer than {1 << MAX_DISTANCE} fingerprints"
        )
    prints = prints.select("doc_id", "fingerprint")
    node = F.min("doc_id").cast("bigint").alias("node")
    nodes_df = materialize(prints.dropna().groupBy("fingerprint").agg(node))

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _build_spanning_forests(
            pairs
            for batch in batches
            for pairs in _find_near_pairs(batch, max_distance)
        )

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _build_spanning_forests(
            np.column_stack(batch.columns) for batch in batches
        )

    edges_df = reduce(
        DataFrame.union, _build_candidate_buckets(nodes_df, bucket_size)
    ).mapInArrow(verify_candidates, _LINKS)
    components_df = connected_components(
        materialize(edges_df.distinct().mapInArrow(contract_edges, _LINKS))
    )
    labels_df = nodes_df.join(components_df.hint("merge"), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component")
    )
    component_id = F.when(F.isnotnull("doc_id"), F.col("component")).alias(
        "component_id"
    )
    labelled_df = lookup_join(prints, labels_df.hint("merge"), ["fingerprint"], "left")
    return labelled_df.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Drop near-duplicates, keeping rows with their group's smallest ``doc_id`` or a null id."""
    groups_df = find_near_duplicate_groups(docs, shingle_words, max_distance)
    # Materialize the ids so Spark knows their size and, if small, can avoid shuffling the text.
    duplicates_df = materialize(
        groups_df.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    )
    return docs.join(
        duplicates_df, docs["doc_id"] == duplicates_df["doc_id"], "left_anti"
    )


def fuzzy_keys(prints: pa.Array) -> pa.Array:
    """Return a list of bucket keys for each fingerprint: 4 to 24 integers, 21 on average."""
    bits = prints.to_numpy().view(np.uint64)
    syndromes, error_patterns = _build_decoding_tables()
    keys = []
    for table_id in range(_PARTS):
        quarter = np.int32(bits % (1 << _QUARTER_BITS))
        bits = bits >> _QUARTER_BITS | bits << (64 - _QUARTER_BITS)
        segment = np.int32(bits % (1 << _SEGMENT_BITS))
        syndrome = syndromes[segment >> _CHECK_BITS] ^ segment % (1 << _CHECK_BITS)
        codeword_indices = (segment[:, None] ^ error_patterns[syndrome]) >> _CHECK_BITS
        keys.append(
            (table_id << _QUARTER_BITS | quarter[:, None]) << _INDEX_BITS
            | codeword_indices
        )
    keys = np.sort(np.hstack(keys))
    is_new = np.diff(keys, prepend=-1) != 0
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_new.sum(axis=1)), keys[is_new]
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[n:] for n in range(min(shingle_words, len(words)))))
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, _SEED) for shingle in shingles], ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def _build_decoding_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from index to syndrome and from syndrome to error patterns.

    Each error pattern maps a segment to a nearby codeword. If there is only one such codeword,
    its pattern is repeated six times.
    """
    bit_masks = [1 << bit for bit in range(_SEGMENT_BITS)]
    correctable_errors = np.int32(
        [sum(bits) for n in range(4) for bits in combinations(bit_masks, n)]
    )
    error_by_syndrome = correctable_errors[
        np.argsort(_compute_syndromes(correctable_errors))
    ]
    probes = np.int32([0, *bit_masks])
    error_patterns = np.sort(
        probes
        ^ error_by_syndrome[
            np.arange(len(error_by_syndrome))[:, None] ^ _compute_syndromes(probes)
        ]
    )
    # The 24 probes decode either to a single codeword or to six codewords, four probes each.
    return (
        _compute_syndromes(np.arange(1 << _INDEX_BITS, dtype=np.int32) << _CHECK_BITS),
        error_patterns[:, ::4],
    )


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each 23-bit word modulo the generator polynomial."""
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (_GENERATOR << shift)
    return words


def _build_candidate_buckets(
    nodes_df: DataFrame, bucket_size: int
) -> Iterator[DataFrame]:
    """Yield buckets of at most ``bucket_size`` ``members`` that cover every near-duplicate pair."""
    keys = F.explode_outer(F.arrow_udf(fuzzy_keys, "array<int>")("fingerprint"))
    table_id_sql = f"shiftright(key, {_QUARTER_BITS + _INDEX_BITS})"
    quarter_mask = F.expr(
        f"shiftleft({(1 << _QUARTER_BITS) - 1}L, {_QUARTER_BITS} * {table_id_sql})"
    )
    expanded_masks = F.explode_outer(
        F.arrow_udf(_expand_masks, "array<bigint>")("equal_bits")
    )
    members = F.collect_list(F.struct("fingerprint", "node")).alias("members")
    is_oversized = F.col("count") > bucket_size

    keyed_df = nodes_df.withColumn("key", keys).withColumn("equal_bits", quarter_mask)
    while True:
        bucket_counts_df = keyed_df.groupBy(*_BUCKET).count().filter(F.col("count") > 1)
        # Force a sort-merge join: Spark uses the pre-explode size estimate and would broadcast.
        counted_df = materialize(
            lookup_join(keyed_df, bucket_counts_df.hint("merge"), _BUCKET)
        )
        yield counted_df.filter(~is_oversized).groupBy(*_BUCKET).agg(members).select(
            "members"
        )
        oversized_df = counted_df.filter(is_oversized).drop("key", "count")
        if oversized_df.isEmpty():
            return
        keyed_df = oversized_df.distinct().withColumn("equal_bits", expanded_masks)
        keyed_df = keyed_df.withColumn("key", F.expr("fingerprint & equal_bits"))


def _expand_masks(masks: pa.Array) -> pa.Array:
    """Expand each mask into four, distributing its unset bits among them round-robin."""
    masks, bits = masks.to_numpy(), 1 << np.arange(64, dtype=np.int64)
    unset_bits = ~masks[:, None] & bits
    part_ids = np.cumsum(unset_bits != 0, axis=1) % _PARTS
    expanded_masks = np.column_stack(
        [masks | unset_bits.sum(axis=1, where=part_ids == n) for n in range(_PARTS)]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets([_PARTS] * len(masks)), expanded_masks.ravel()
    )


def _find_near_pairs(batch: pa.RecordBatch, max_distance: int) -> Iterator[np.ndarray]:
    """Yield each bucket's node pairs whose fingerprints differ in at most ``max_distance`` bits."""
    simhashes, nodes = (
        field.to_numpy() for field in batch["members"].flatten().flatten()
    )
    for start, end in pairwise(
        lengths_to_offsets(batch["members"].value_lengths().to_numpy())
    ):
        bits = simhashes[start:end].view(np.uint64)
        is_match = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
        yield nodes[start + np.argwhere(np.triu(is_match, 1))]


def _build_spanning_forests(pairs: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Reduce each batch of pairs to edges from each node to the smallest node in its component."""
    for batch in batch_by_size(filter(len, pairs), _LINKS_AT_ONCE):
        nodes, edges = np.unique(np.concatenate(batch), return_inverse=True)
        root = np.arange(len(nodes))
        while len(edges):
            np.minimum.at(root, edges.max(axis=1), edges.min(axis=1))
            while (root[root] != root).any():
                root = root[root]
            edges = root[edges]
            edges = edges[edges[:, 0] != edges[:, 1]]
        is_child = nodes != nodes[root]
        yield pa.record_batch({"a": nodes[is_child], "b": nodes[root][is_child]})
