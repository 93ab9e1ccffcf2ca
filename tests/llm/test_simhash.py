import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    reference_components,
    create_documents_df,
    prose,
    table,
    values,
    with_conflicting_columns,
)
from weirline.llm import vantage
from weirline.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    cluster_fingerprints,
    find_near_duplicates,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def make_clustered_fingerprints(count, seed):
    """Generate random fingerprints, chains at small Hamming distances, and one dense cluster."""
    rng = np.random.default_rng(seed)
    points = rng.integers(2**64, size=count, dtype=np.uint64).tolist()
    for _ in range(count):
        bits = rng.choice(64, rng.integers(1, 8), replace=False)
        points.append(
            points[rng.integers(len(points))] ^ sum(1 << int(bit) for bit in bits)
        )
    points += [
        points[0] ^ int(bits) << 20 for bits in rng.integers(1 << 14, size=count)
    ]
    return np.unique(np.array(points, np.uint64))


def brute_force_close_pairs(points, max_distance):
    is_close = np.bitwise_count(points[:, None] ^ points) <= max_distance
    return set(map(tuple, np.argwhere(np.triu(is_close, 1)).tolist()))


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "a b c d",
        "a b c d e",
        "a\x0bb\x1cc\x85d É e f",
        "x y " * 40_000,
    ]
    actual = values(spark, texts, fingerprint)
    assert [value % 2**64 for value in actual] == [
        reference_fingerprint(text) for text in texts
    ]
    assert actual[texts.index("a b c d")] == values(spark, ["a b c d"], F.xxhash64)[0]


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 7])
def test_sharded_tree_search_finds_all_close_pairs(distance, monkeypatch):
    monkeypatch.setattr(vantage, "_PAIRS_PER_LEAF", 400)
    points = make_clustered_fingerprints(700, distance)
    actual_pairs = set()
    for tree in vantage.build_forest(distance):
        routing_tree = tree.top(points[::9], 4, np.random.default_rng(0))
        indices, shards, is_primary = vantage.route_to_shards(routing_tree, points)
        assert sorted(indices[is_primary]) == list(range(len(points)))
        for shard in np.unique(shards):
            member_indices = indices[shards == shard]
            for pairs in tree.pairs(
                points[member_indices], is_primary[shards == shard]
            ):
                actual_pairs |= {
                    (min(a, b), max(a, b))
                    for a, b in member_indices[pairs].T.tolist()
                    if a != b
                }
    assert actual_pairs == brute_force_close_pairs(points, distance)


def test_shards_are_balanced_with_low_fan_out():
    rng = np.random.default_rng(0)
    points = rng.integers(2**64, size=100_000, dtype=np.uint64)
    _, shards, is_primary = vantage.route_to_shards(
        vantage.build_forest(4)[0].top(points[:2_048], 6, rng), points
    )
    assert np.bincount(shards[is_primary]).max() < 4 * len(points) / 64
    assert len(shards) < 5 * len(points)


@pytest.mark.parametrize("shard_rows", [20, 100])
def test_components_match_brute_force_with_skewed_fingerprints(spark, shard_rows):
    unique_fingerprints = make_clustered_fingerprints(600, 9)
    indices = np.append(
        np.random.default_rng(0).permutation(len(unique_fingerprints)), [5] * 900
    )
    rows = [*enumerate(unique_fingerprints[indices].view(np.int64).tolist())]
    fingerprints_df = table(spark, rows, "doc_id long, fingerprint long")
    actual = (
        cluster_fingerprints(fingerprints_df, shard_rows=shard_rows)
        .drop("fingerprint")
        .collect()
    )
    assert len(actual) == len(indices)
    assert dict(actual) == reference_components(
        range(len(indices)), brute_force_close_pairs(unique_fingerprints[indices], 4)
    )


def test_deduplication_keeps_one_row_per_cluster_with_edge_cases(spark):
    text = prose(1, 2_000)
    rows = [(9, text), (4, f"{text} more"), (None, text.upper()), (None, prose(2, 50))]
    rows += (
        [(7, prose(3, 50))] * 3
        + [(9, prose(4, 50))]
        + [*enumerate(EDGE_CASE_TEXTS, 20)]
    )
    docs_df = with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    fingerprints = [reference_fingerprint(text) for _, text in rows[:3]]
    assert all((a ^ b).bit_count() <= 4 for a, b in combinations(fingerprints, 2))

    deduplicated_df = drop_near_duplicates(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    expected = [rows[1], rows[3], rows[4], rows[7], rows[8], *rows[11:]]
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []
