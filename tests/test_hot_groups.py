"""Tests for operators that must handle data skew, covering code paths used only at scale."""

import random
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import as_multiset, create_df, get_executed_plan
from weirline.monitoring.log import compute_offset_ranges
from weirline.operators.as_of import join_as_of
from weirline.operators.dedup import latest_per_key
from weirline.operators.history import build_validity_periods
from weirline.operators.joins import (
    broadcast_if_small,
    salted_aggregate_join,
    null_safe_join,
    salted_lookup_join,
    collect_salts,
)
from weirline.operators.key_filter import KeyBloomFilter
from weirline.operators.links import find_roots
from weirline.operators.merge import MergeRule, merge_rows
from weirline.operators.ordering import (
    offset_blocks,
    with_row_number,
    with_running_total,
    with_lag,
)
from weirline.operators.packing import assign_bins


@pytest.fixture
def as_if_large(spark):
    """Return a session with auto-broadcast disabled and low skew thresholds to mimic large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "20")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    return session


def largest_task_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_deduplication_applies_group_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("1 AS hot", "id % 2 AS key", "id")
    latest = latest_per_key(df, ["hot", "key"], ["id"])
    assert as_multiset(latest) == as_multiset([(1, 0, 98), (1, 1, 99)])
    assert get_executed_plan(latest).count("WindowGroupLimit") == 2
    assert latest_per_key(df, [], ["id"]) is df


def test_merge_uses_skew_join_for_hot_target_key(as_if_large):
    target = as_if_large.range(9_000, numPartitions=6)
    target = target.selectExpr(
        "IF(id < 3000, NULL, id) AS id", "sha2(string(id), 256) AS note"
    )
    changes = create_df(
        as_if_large, "id bigint, note string", (None, "new"), (-1, "new")
    )
    result = merge_rows(target, changes, MergeRule(("id",)))
    assert "skew=true" in get_executed_plan(result)
    assert result.filter("note = 'new'").count() == 3_001


def test_salted_lookup_join_distributes_hot_key_without_aqe(as_if_large):
    as_if_large.conf.set("spark.sql.adaptive.enabled", "false")
    df = as_if_large.range(9_000).selectExpr("IF(id < 3000, 0, id) AS key", "id")
    lookup = create_df(
        as_if_large, "key long, note string", (0, "hot"), (4_000, "cold"), (-1, "none")
    )
    joined = salted_lookup_join(df, lookup, ["key"], F.col("id"))
    assert as_multiset(joined.select("note")) == {
        ("hot",): 3_000,
        ("cold",): 1,
        (None,): 5_999,
    }
    assert largest_task_share(joined.filter("note IS NULL OR note != ''")) < 0.1


def test_as_of_join_matches_brute_force_search(spark):
    rng = random.Random(6)

    def generate_rows(count):
        times = [None, *range(-7_200, 20_000, 900)]
        return [
            (rng.choice([None, 1, 1, 1, 2, n]), rng.choice(times), n)
            for n in range(count)
        ]

    history = generate_rows(40)
    rows = generate_rows(300) * 2
    joined = join_as_of(
        create_df(spark, "key int, second int, row int", *rows),
        create_df(spark, "key bigint, second int, version int", *history),
        key="key",
        at=F.timestamp_seconds("second"),
        since=F.timestamp_seconds("second"),
        ties=["version"],
        values={"found": "version"},
        spread_by=F.col("row"),
    )

    def get_version_as_of(key, second):
        versions = [h[1:] for h in history if None not in (*h, second) and h[0] == key]
        return max((h for h in versions if h[0] <= second), default=(None, None))[1]

    assert as_multiset(joined) == as_multiset(
        (*row, get_version_as_of(*row[:2])) for row in rows
    )


def test_as_of_join_prefilters_history_with_broadcast_semi_join(as_if_large):
    history = as_if_large.range(1_000).selectExpr("id % 100 AS key", "id AS second")
    joined = join_as_of(
        create_df(as_if_large, "key bigint, second bigint", (7, 250), (8, 1)),
        history,
        key="key",
        at=F.timestamp_seconds("second"),
        since=F.timestamp_seconds("second"),
        ties=["second"],
        values={"found": "second"},
        spread_by=F.col("second"),
    )
    assert as_multiset(joined) == as_multiset([(7, 250, 207), (8, 1, None)])
    semi_joins = [
        line for line in get_executed_plan(joined).splitlines() if "LeftSemi" in line
    ]
    assert semi_joins and all("BroadcastHashJoin" in line for line in semi_joins)


def test_salted_aggregate_join_distributes_hot_key_without_aqe(as_if_large):
    as_if_large.conf.set("spark.sql.adaptive.enabled", "false")
    df = as_if_large.range(9_000).selectExpr(
        "IF(id < 3000, NULL, id) AS key", "id * 999 AS at"
    )
    sizes = df.groupBy("key").agg(F.count("*").alias("size"), collect_salts("at"))
    joined = salted_aggregate_join(df, sizes, ["key"], "at")
    assert joined.columns == ["key", "at", "size"]
    assert as_multiset(joined.select("size")) == {(3_000,): 3_000, (1,): 6_000}
    assert largest_task_share(joined) < 0.1


@pytest.mark.parametrize("run_length", [50, 1_000])
def test_lag_returns_previous_value_for_hot_and_cold_keys(spark, run_length):
    rows = [
        (None if n % 3 == 0 else -1 if n % 3 == 1 else n // 9, n * 999)
        for n in range(600)
    ]
    result = with_lag(
        create_df(spark, "key int, log_offset bigint", *reversed(rows)),
        "before",
        F.col("log_offset"),
        ["key"],
        ["log_offset"],
        offset_blocks(),
        run_length,
    )
    last_offsets, expected = {}, []
    for key, offset in rows:
        expected.append((key, offset, last_offsets.get(key)))
        last_offsets[key] = offset
    assert as_multiset(result) == as_multiset(expected)
    numbered = spark.read.parquet(*result.inputFiles())
    assert numbered.count() == (400 if run_length == 50 else 0)


def test_global_row_numbering_is_distributed_across_tasks(as_if_large):
    as_if_large.conf.set("spark.sql.adaptive.enabled", "false")
    df = as_if_large.range(9_000).selectExpr("id", "id * 999 - 5000 AS log_offset")
    numbered = with_row_number(
        df, "number", [], ["log_offset"], offset_blocks(), run_length=50
    )
    correctly_numbered = numbered.filter("number = id")
    assert correctly_numbered.count() == 9_000
    assert largest_task_share(correctly_numbered) < 0.15


def test_detects_offset_gaps_within_and_between_ranges_of_any_size(spark):
    rng = random.Random(8)
    partitions = [
        range(-64, 200),
        [0, 63],
        [63, 64, 66],
        sorted(rng.sample(range(-300, 300), 200)),
        sorted({rng.randrange(2**bits) for bits in (5, 17, 37, 61) for _ in range(9)}),
    ]
    rows = [
        ("t", i, offset) for i, offsets in enumerate(partitions) for offset in offsets
    ]
    log = create_df(spark, "topic string, log_partition int, log_offset bigint", *rows)
    for row, offsets in zip(
        sorted(compute_offset_ranges(log).collect()), partitions, strict=True
    ):
        gaps = [b - a - 1 for a, b in pairwise(offsets) if b - a > 1]
        assert row[2:5] == (offsets[0], offsets[-1] + 1, len(offsets))
        assert row[5:] == (sum(gaps), len(gaps), max(gaps, default=0))


def test_lookup_is_broadcast_only_within_row_limit(as_if_large):
    df = as_if_large.range(10)
    lookup = as_if_large.range(5)
    for max_rows, expect_broadcast in ((5, True), (4, False)):
        joined = null_safe_join(
            df, broadcast_if_small(lookup, max_rows), ["id"], "inner"
        )
        assert ("Broadcast" in get_executed_plan(joined), joined.count()) == (
            expect_broadcast,
            5,
        )


@pytest.mark.parametrize("few_blocks", [0, 1_000])
def test_running_totals_match_sequential_cumulative_sum(spark, few_blocks):
    rng = random.Random(5)
    offsets = sorted(
        {
            rng.randrange(-(2**bits), 2**bits)
            for bits in (8, 16, 36, 63)
            for _ in range(20)
        }
    )
    values = [rng.randrange(-5, 9) for _ in offsets]
    rows = [(key, *pair) for key in ("hot", None) for pair in zip(offsets, values)]
    source = create_df(
        spark, "key string, log_offset bigint, value int", *rng.sample(rows, len(rows))
    )
    totals = with_running_total(
        source,
        "total",
        F.col("value"),
        ["key"],
        ["log_offset"],
        offset_blocks(),
        few_blocks,
    )
    assert as_multiset(totals) == as_multiset(
        (*row, total) for row, total in zip(rows, [*accumulate(values)] * 2)
    )


def test_distributed_bin_packing_matches_sequential_packing(spark):
    rng, rows = random.Random(11), []
    for key, count in (("hot", 120), (None, 40), ("small", 5)):
        bin_no, bin_total = 1, 0
        for position in range(count):
            size = rng.choice([0, 1, 250, 500, 1_000, rng.randrange(400)])
            bin_no, bin_total = (
                (
                    bin_no,
                    bin_total + size,
                )
                if bin_total + size <= 1_000
                else (bin_no + 1, size)
            )
            rows.append((key, position, size, bin_no))
    items = create_df(spark, "key string, place int, size bigint", *rows)
    assert as_multiset(
        assign_bins(items, ["key"], ["place"], "size", 1_000, max_items_per_task=9)
    ) == as_multiset(rows)


def test_find_roots_handles_long_chains_branches_and_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 300)]
    cycle = [(1_000 + step, 1_000 + (step + 1) % 37) for step in range(37)]
    extra_edges = [(500, 150), (501, 1_005), (502, 502)]
    roots = find_roots(
        create_df(spark, "node bigint, link bigint", *chain, *cycle, *extra_edges)
    )
    rootless = [(node, None, None) for node, _ in cycle + extra_edges[1:]]
    assert as_multiset(roots) == as_multiset(
        [*((node, 0, node) for node, _ in chain), (500, 0, 151), *rootless]
    )


@pytest.mark.parametrize("block_rows", [1, 40])
def test_validity_periods_are_merged_across_blocks(spark, block_rows):
    rng = random.Random(2)
    statuses = [
        s
        for _ in range(40)
        for s in [rng.choice(["a", "b", None])] * rng.choice([1, 2, 20])
    ]
    rows = [
        (1, status, offset // 100, offset, -offset, 0)
        for offset, status in enumerate(statuses)
    ]
    schema = """id int, status string, batch_no int, log_offset bigint, log_time bigint,
        log_partition int"""
    periods = build_validity_periods(
        create_df(spark, schema, *rows, *rows[:30]), "id", "status", block_rows
    )

    runs = [list(run) for _, run in groupby(rows, key=lambda row: row[1])]
    starts = [run[0][4] for run in runs] + [None]
    assert as_multiset(periods) == as_multiset(
        (1, n + 1, run[0][1], starts[n], starts[n + 1], len(run), run is runs[-1])
        for n, run in enumerate(runs)
    )


def test_saved_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, tmp_path
):
    KeyBloomFilter(spark, str(tmp_path)).build(
        spark.range(20_000).selectExpr("int(id)"), ["id"]
    )
    probed = KeyBloomFilter(spark, str(tmp_path)).probe(spark.range(40_000), "maybe")
    hits = dict(probed.filter("maybe").groupBy(F.col("id") < 20_000).count().collect())
    assert hits[True] == 20_000 and hits.get(False, 0) < 100
