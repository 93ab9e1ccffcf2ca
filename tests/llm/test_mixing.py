import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import table, with_conflicting_columns
from weirline.llm.mixing import (
    MAX_BROADCAST_SOURCES,
    plan_mix,
    explode_copies,
    assign_cyclic_weights,
)
from weirline.llm.skew import uniform

DOCS_SCHEMA = "doc_id long, source string, tokens long, worth double"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes, weights, total_share, max_epochs):
    capped, budget = {}, total_share * sum(sizes.values())
    while True:
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped
        }
        scale = (budget - sum(capped.values())) / (sum(uncapped_weights.values()) or 1)
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped_weights
            if scale * uncapped_weights[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        capped |= newly_capped


@pytest.mark.parametrize("broadcast_sources", [MAX_BROADCAST_SOURCES, 0])
def test_mix_matches_full_sort_and_prefix_sum(spark, broadcast_sources):
    rng = random.Random(3)
    sources = ["hot"] * 40 + ["B", "a", "a", "é", "𝒳", "￿", "", None] + ["z"] * 9
    rows = [
        (n, rng.choice(sources), rng.randint(0, 300), rng.random())
        for n in range(6_000)
    ]
    docs = table(spark, rows, DOCS_SCHEMA)
    weights = assign_cyclic_weights(docs, (3, 1, 2))
    sorted_sources = ["", "B", "a", "hot", "z", "é", "￿", "𝒳", None]
    assert dict(weights.collect()) == dict(
        zip(sorted_sources, [3, 1, 2] * 3, strict=True)
    )

    mix_options = {
        "total_share": 1.2,
        "max_epochs": 2,
        "broadcast_sources": broadcast_sources,
    }
    plan = plan_mix(docs, weights, size="tokens", quality="worth", **mix_options)
    plan = plan.withColumn(
        "key", -F.log(uniform(0, "doc_id")) / F.col("worth")
    ).collect()

    sizes = Counter()
    for _, source, tokens, _ in rows:
        sizes[source] += tokens
    targets = reference_targets(sizes, dict(weights.collect()), 1.2, 2)
    cumulative_tokens = Counter()
    assert len(plan) == len(rows)
    for row in sorted(plan, key=lambda row: row.key):
        epochs, budget = divmod(targets[row.source], sizes[row.source])
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.copies == epochs + (
            0 < budget >= cumulative_tokens[row.source] + row.tokens / 2
        )
        cumulative_tokens[row.source] += row.tokens


def test_skewed_high_cardinality_sources_are_balanced_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "12")
    rng, sizes = random.Random(4), Counter()
    sources = [f"site {rng.randrange(3_000)}" if n % 3 else "hot" for n in range(9_000)]
    rows = [(n, name, int(rng.lognormvariate(4, 2))) for n, name in enumerate(sources)]
    for _, source, tokens in rows:
        sizes[source] += tokens
    weights = {source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted(sizes))}

    docs = table(session, rows, DOCS_SCHEMA)
    mix_options = {"total_share": 1.5, "max_epochs": 2, "broadcast_sources": 100}
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, (3, 1, 2)), size="tokens", **mix_options
    )
    plan = plan.withColumn("task", F.spark_partition_id()).collect()
    targets = {row.source: row.target for row in plan}
    assert targets == pytest.approx(reference_targets(sizes, weights, 1.5, 2))
    assert (
        len(plan) == len(rows)
        and max(Counter(row.task for row in plan).values()) < 1_000
    )


def test_caps_all_sources_at_max_epochs_when_budget_is_unreachable(spark):
    docs = table(
        spark, [(1, "a", 10), (2, "a", 10), (3, "b", 30), (4, "b", 30)], DOCS_SCHEMA
    )
    weights = table(spark, [("a", 0.7), ("b", 0.1)], WEIGHTS_SCHEMA)
    plan = plan_mix(
        docs, weights, size="tokens", total_share=9, max_epochs=1.5
    ).collect()
    actual = sorted((row.target, row.copies) for row in plan)
    assert actual == [(30, 1), (30, 2), (90, 1), (90, 2)]


def test_higher_quality_documents_are_sampled_more_often(spark):
    rows = [(n, "web", 1, 9.0 if n % 2 else 1.0) for n in range(10_000)]
    weights = table(spark, [("web", 1.0)], WEIGHTS_SCHEMA)
    docs = table(spark, rows, DOCS_SCHEMA)
    plan = plan_mix(docs, weights, size="tokens", quality="worth", total_share=0.05)
    counts_by_quality = Counter(row.worth for row in explode_copies(plan).collect())
    assert (
        counts_by_quality.total() == 500
        and 6 < counts_by_quality[9.0] / counts_by_quality[1.0] < 13
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", 10, None),
        (2, "a", 10, float("nan")),
        (3, "a", 10, 1.0),
        (3, "a", 10, 1.0),
    ]
    rows += [
        (None, "empty", None, 1.0),
        (5, "empty", -4, 1.0),
        (6, "unweighted", 20, 1.0),
    ]
    docs = with_conflicting_columns(table(spark, rows, DOCS_SCHEMA))
    weights = table(
        spark, [("a", 1.0), ("empty", 5.0), ("absent", 9.0)], WEIGHTS_SCHEMA
    )
    plan = plan_mix(docs, weights, size="tokens", quality="worth", max_epochs=3)
    actual = Counter(
        (row.doc_id, row.target, row.copies, row.key) for row in plan.collect()
    )
    expected = [
        (1, 60, 1),
        (2, 60, 1),
        (3, 60, 2),
        (3, 60, 2),
        (None, 0, 0),
        (5, 0, 0),
        (6, 0, 0),
    ]
    assert actual == Counter((*row, "mine") for row in expected)
    assert sorted(row.epoch for row in explode_copies(plan).collect()) == [
        0,
        0,
        0,
        0,
        1,
        1,
    ]


def test_empty_input_returns_empty_mix(spark):
    docs = table(spark, [], DOCS_SCHEMA)
    assert (
        plan_mix(docs, assign_cyclic_weights(docs, (1,)), size="tokens").collect() == []
    )
