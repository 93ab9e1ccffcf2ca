import numpy as np
import pytest

from tests.llm.corpus import reference_components, table, with_conflicting_columns
from weirline.llm.cross_polytope import (
    CrossPolytopeLSH,
    is_candidate_pair,
    rotate,
    normalize_vectors,
)
from weirline.llm.embeddings import find_near_duplicate_vectors

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def make_vectors_at_cosine(unit_vectors, cosine, rng):
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_vectors(
        noise - unit_vectors * (unit_vectors * noise).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicates(vectors):
    unit_vectors = normalize_vectors(vectors)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = reference_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (n, adjacency[n].sum(), roots[n], roots[n] == n)
        for n in range(len(unit_vectors))
    ]


@pytest.mark.parametrize("length", [1, 3, 64, 100])
def test_rotation_preserves_inner_products(length):
    vectors = np.random.default_rng(0).normal(size=(5, length))
    rotated = rotate(vectors, np.random.default_rng(1))
    assert np.allclose(rotated @ rotated.T, vectors @ vectors.T)


@pytest.mark.parametrize(
    "vectors, length", [(1_000, 64), (1_000, 8), (10**6, 300), (10**10, 64)]
)
def test_recall_at_threshold_holds_across_index_sizes(vectors, length):
    rng = np.random.default_rng(5)
    index = CrossPolytopeLSH.sized_for(vectors, 512, 0.9, 0.999, 0)
    queries = normalize_vectors(rng.normal(size=(1_000, length)))
    neighbors = make_vectors_at_cosine(queries, 0.9, rng)
    collisions = [
        is_candidate_pair(index.buckets(queries, n), index.buckets(neighbors, n))
        for n in range(index.tables)
    ]
    assert np.any(collisions, axis=0).mean() >= 0.99


@pytest.mark.parametrize("settings", [{}, {"slice_rows": 150, "bucket_rows": 4}])
def test_degrees_and_components_match_brute_force_on_skewed_data(spark, settings):
    rng = np.random.default_rng(2)
    base_vectors = normalize_vectors(rng.normal(size=(300, 64)))
    chain = [base_vectors[3:4]]
    for _ in range(30):
        chain.append(make_vectors_at_cosine(chain[-1], 0.93, rng))
    vector_groups = [
        base_vectors,
        make_vectors_at_cosine(base_vectors[10:60], 0.901, rng),
        make_vectors_at_cosine(base_vectors[60:110], 0.899, rng),
        make_vectors_at_cosine(
            base_vectors[[0] * 400], rng.uniform(0.96, 1, (400, 1)), rng
        ),
        make_vectors_at_cosine(base_vectors[[1] * 60], 0.95, rng),
        base_vectors[[0] * 30 + [2] * 200 + [10] * 3],
        base_vectors[[2]] * 7,
        *chain[1:],
    ]
    vectors = rng.permutation(np.vstack(vector_groups))
    vectors_df = table(spark, [*enumerate(vectors.tolist())], VECTORS_SCHEMA)
    actual_df = find_near_duplicate_vectors(vectors_df, recall=1 - 1e-7, **settings)
    assert sorted(actual_df.collect()) == brute_force_duplicates(vectors)


def test_invalid_vectors_have_no_near_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [*enumerate(invalid_vectors * 2), (None, [1.0, 0.0]), (30, [1.0, 0.0, 0.0])]
    rows += [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e299]),
        (22, [1e-300, -0.0]),
    ]
    actual = find_near_duplicate_vectors(
        with_conflicting_columns(table(spark, rows, VECTORS_SCHEMA))
    ).collect()
    singletons = {(n, 0, n, True) for n in [*range(12), None, 30]}
    assert len(actual) == 17 and set(actual) == singletons | {
        (n, 2, 20, n == 20) for n in (20, 21, 22)
    }


def test_empty_input_has_no_components(spark):
    assert find_near_duplicate_vectors(table(spark, [], VECTORS_SCHEMA)).collect() == []
