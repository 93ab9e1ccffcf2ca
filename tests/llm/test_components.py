import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import reference_components, table
from weirline.llm import components as module
from weirline.llm.components import connected_components, build_star_edges

EDGE_LISTS = st.lists(
    st.tuples(st.integers(-20, 40), st.integers(-20, 40)), max_size=80
)


def expected_components(edges):
    roots = reference_components({node for edge in edges for node in edge}, edges)
    return {node: root for node, root in roots.items() if node != root}


@given(EDGE_LISTS)
@settings(deadline=None, database=None)
def test_star_edges_preserve_components(edges):
    nodes, roots = build_star_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(
        zip(nodes.tolist(), roots.tolist(), strict=True)
    ) == expected_components(edges)


@given(EDGE_LISTS, st.integers(1, 9), st.booleans())
@settings(deadline=None, database=None)
def test_converges_only_when_all_roots_are_final(
    edges, num_partitions, all_groups_large
):
    endpoints = np.array([edge for edge in edges if edge[0] != edge[1]] + [(61, 0)]).T
    expected = expected_components(endpoints.T.tolist())
    converged = False
    nodes, targets = endpoints.max(axis=0), endpoints.min(axis=0)
    with patch.object(module, "_LARGE_CROWD", 0 if all_groups_large else 99):
        while not converged:
            source_masks = [
                module._part(nodes, num_partitions) == partition
                for partition in range(num_partitions)
            ]
            merged = np.hstack(
                [
                    module._link_via_local_roots(nodes[mask], targets[mask])
                    for mask in source_masks
                ]
            )
            incident_masks = [
                (module._part(merged, num_partitions) == partition).any(axis=0)
                for partition in range(num_partitions)
            ]
            updated_edges = pa.concat_tables(
                module._shortcut_edges(*merged[:, mask], partition, num_partitions)
                for partition, mask in enumerate(incident_masks)
                if mask.any()
            ).to_pandas()
            converged, updated_edges = (
                updated_edges.settled.all(),
                updated_edges[updated_edges.node != updated_edges.target],
            )
            nodes, targets = (
                updated_edges.node.to_numpy(),
                updated_edges.target.to_numpy(),
            )
    assert sorted(zip(updated_edges.node, updated_edges.root, strict=True)) == sorted(
        expected.items()
    )


def test_path_star_and_random_graphs_converge_in_few_iterations(spark, monkeypatch):
    rng = random.Random(1)
    shuffled_path = rng.sample(range(10_000, 11_000), 1_000)
    edges = [(n, n + 1) for n in range(2_000)] + list(
        zip(shuffled_path, shuffled_path[1:], strict=False)
    )
    edges += [(2**62, n) for n in range(-3_000, -1_000)]
    edges += [
        (rng.randrange(20_000, 21_000), rng.randrange(20_000, 21_000))
        for _ in range(600)
    ]
    expected = expected_components(edges)
    rng.shuffle(edges)
    store_calls = []
    original_store = module.RollingMaterializer.store
    monkeypatch.setattr(
        module.RollingMaterializer,
        "store",
        lambda *args: store_calls.append(1) or original_store(*args),
    )
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)

    actual = connected_components(
        table(session, edges, "a long, b long"), 200
    ).collect()

    assert len(actual) == len(expected) and dict(actual) == expected
    assert 3 < len(store_calls) < 14


def test_ignores_self_loops_nulls_and_duplicate_edges(spark):
    edges = [(1, 1), (None, 2), (4, 3), (3, 4), (4, 3)]
    assert connected_components(table(spark, edges, "a int, b int")).collect() == [
        (4, 3)
    ]
    assert connected_components(table(spark, [], "a int, b int")).collect() == []
