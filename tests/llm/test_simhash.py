"""Golay keys find every near-duplicate pair, and groups match a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.compare import to_sorted_rows
from tests.llm.corpus import read_rows, write_tables
from tillstream.distributed import graph
from tillstream.llm import jobs, simhash
from tillstream.sources.scratch import materialize


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(fingerprints, max_distance=3):
    components = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (
            fingerprints[a] ^ fingerprints[b]
        ).bit_count() <= max_distance and b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(members) for doc_id, members in components.items()}


def to_signed_int64(values):
    return np.array(list(values), np.uint64).view(np.int64)


@pytest.mark.parametrize("seed", range(4))
def test_fingerprints_within_hamming_distance_three_share_a_key(seed):
    bit_masks = [1 << bit for bit in range(64)]
    error_masks = [
        sum(bits) for count in range(4) for bits in combinations(bit_masks, count)
    ]
    rng = random.Random(seed)
    fingerprints = to_signed_int64(
        rng.getrandbits(64) if seed else 0 for _ in error_masks
    )
    keys, near_keys = map(
        simhash.fuzzy_keys,
        map(pa.array, (fingerprints, fingerprints ^ to_signed_int64(error_masks))),
    )
    assert not any(
        set(a).isdisjoint(b) for a, b in zip(keys.to_pylist(), near_keys.to_pylist())
    )


def test_unrelated_fingerprints_rarely_share_a_key():
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 100_000)
    _, key_counts = np.unique(
        simhash.fuzzy_keys(pa.array(fingerprints)).flatten(), return_counts=True
    )
    assert (key_counts * (key_counts - 1)).sum() / len(
        fingerprints
    ) ** 2 < 1 / 2_000_000


def test_simhash_groups_match_brute_force(spark, corpus_dir, tmp_path):
    texts = [text for (text,) in read_rows(corpus_dir, "documents", "text")]
    texts += [None, "", " \t\n", "One", "one", "a  B", "a b", "É b", "é b", "a\u00a0b"]
    texts.append("x y z " * 40_000)
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    expected = [
        (n, f"{fingerprints[n]:016x}", component)
        for n, component in brute_force_components(fingerprints).items()
    ]
    data_dir = write_tables(tmp_path, documents=list(enumerate(texts)))
    assert to_sorted_rows(jobs.simhash_groups(spark, data_dir)) == expected


@pytest.mark.parametrize("max_distance", [1, 3])
def test_grouping_handles_chains_and_hot_keys(spark, max_distance):
    rng = random.Random(7)

    def random_bit_mask(count, width=64):
        return sum(1 << bit for bit in rng.sample(range(width), count))

    values = [rng.getrandbits(64)]
    for _ in range(300):
        values.append(values[-1] ^ random_bit_mask(rng.choice([1, 2, 3, 3, 3, 3, 4])))
    values += [
        values[0] ^ random_bit_mask(rng.randrange(6), width=24) for _ in range(400)
    ]
    fingerprints = dict(zip(rng.sample(range(-50, 10_000), len(values)), values))
    table = pa.table(
        {"doc_id": list(fingerprints), "fingerprint": to_signed_int64(values)}
    )
    groups_df = simhash.group_fingerprints(
        spark.createDataFrame(table), max_distance, bucket_size=40
    )
    assert dict(
        to_sorted_rows(groups_df.drop("fingerprint"))
    ) == brute_force_components(fingerprints, max_distance)


def test_hot_keys_split_into_bounded_buckets_without_losing_near_pairs(spark):
    rng = np.random.default_rng(3)
    varying_bits = 1 << np.array([*range(0, 64, 5), 63])
    fingerprints = np.unique(
        0x1234_5678_9ABC_DEF0 ^ rng.integers(2, size=(3_000, 14)) @ varying_bits
    )
    table = pa.table(
        {"fingerprint": fingerprints, "node": np.arange(len(fingerprints))}
    )
    shares_bucket = np.eye(len(fingerprints), dtype=bool)
    for buckets_df in simhash._build_candidate_buckets(
        spark.createDataFrame(table), bucket_size=128
    ):
        for (nodes,) in buckets_df.select("members.node").collect():
            assert len(nodes) <= 128
            shares_bucket[np.ix_(nodes, nodes)] = True
    is_near_pair = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64)) <= 3
    )
    assert shares_bucket[is_near_pair].all()
    assert shares_bucket.mean() < 0.5


def test_grouping_does_not_broadcast_keys_or_edges(spark, monkeypatch, capsys):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    for module in (simhash, graph):
        monkeypatch.setattr(module, "materialize", explain_and_materialize)
    table = pa.table({"doc_id": [1, 2, 3, 4], "fingerprint": [0, 0b111, 0b111111, -1]})
    groups_df = explain_and_materialize(
        simhash.group_fingerprints(materialize(spark.createDataFrame(table)))
    )
    components_df = graph.connected_components(
        spark.range(2).selectExpr("id AS a", "id + 1 AS b")
    )
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans
    assert to_sorted_rows(groups_df.drop("fingerprint")) == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
    ]
    assert to_sorted_rows(components_df) == [(0, 0), (1, 0), (2, 0)]


def test_drop_near_duplicates_keeps_one_document_per_group(spark):
    expected = [
        (None, "a b c d", 0),
        *[(1, "A b c d", 0)] * 2,
        (3, "other", 0),
        (4, None, 0),
    ]
    duplicates = [(2, "a  b c\nd", 0), (2, "a  b c\nd", 0), (5, "", 0)]
    docs_df = spark.createDataFrame(
        expected + duplicates, "doc_id int, text string, fingerprint int"
    )
    assert to_sorted_rows(simhash.drop_near_duplicates(docs_df)) == expected


def test_rejects_max_distance_above_limit(spark):
    with pytest.raises(ValueError, match="up to 3"):
        simhash.group_fingerprints(spark.range(0), max_distance=4)


def test_rejects_bucket_size_below_minimum(spark):
    with pytest.raises(ValueError, match="fewer than 8"):
        simhash.group_fingerprints(spark.range(0), bucket_size=7)
