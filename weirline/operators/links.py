"""Resolve chains of links to their roots by pointer jumping, in O(log(chain length)) iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from weirline.operators.joins import salted_lookup_join
from weirline.storage import RollingMaterializer


def find_roots(links: DataFrame) -> DataFrame:
    """Find each node's root, given (``node``, ``link``) edges with unique nodes and no nulls.

    The result has ``node``, ``root`` (the first id on the path with no outgoing edge) and ``hops``.
    ``root`` and ``hops`` are null for a node that is in a cycle or leads into one.

    Each iteration replaces a node's pointer with its target's pointer, doubling the distance
    covered. Every unresolved acyclic chain has a node that resolves in the next iteration, so
    once an iteration resolves no nodes, only cycles remain.
    """
    materializer = RollingMaterializer()
    prev_unresolved_count = None
    pointers = links.selectExpr("node", "link", "1L AS hops", "false AS arrived")
    pointers, unresolved_count = _checkpoint_pointers(pointers, materializer)
    while unresolved_count not in (0, prev_unresolved_count):
        prev_unresolved_count = unresolved_count
        pointers, unresolved_count = _checkpoint_pointers(
            _jump_pointers(pointers), materializer
        )
    return pointers.select(
        "node",
        F.when(F.col("arrived"), F.col("link")).alias("root"),
        F.when(F.col("arrived"), F.col("hops")).alias("hops"),
    )


def _checkpoint_pointers(
    pointers: DataFrame, materializer: RollingMaterializer
) -> tuple[DataFrame, int]:
    """Materialize the pointers to truncate lineage, and return them with the unresolved count."""
    observation = Observation()
    observed = pointers.observe(
        observation, F.count_if(~F.col("arrived")).alias("under_way")
    )
    return materializer.store(observed, "links"), observation.get["under_way"]


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    targets = pointers.selectExpr(
        "node AS link",
        "link AS next_link",
        "hops AS next_hops",
        "arrived AS next_arrived",
    )
    unresolved = pointers.filter("NOT arrived")
    advanced = salted_lookup_join(
        unresolved, targets, ["link"], F.col("node")
    ).selectExpr(
        "node",
        "coalesce(next_link, link) AS link",
        "hops + coalesce(next_hops, 0) AS hops",
        "coalesce(next_arrived, true) AS arrived",
    )
    return advanced.unionByName(pointers.filter("arrived"))
