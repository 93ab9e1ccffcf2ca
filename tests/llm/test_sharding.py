from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    table,
    with_conflicting_columns,
)
from weirline.llm.sharding import (
    fisher_yates_shuffle,
    shuffle_into_shards,
    write_shards,
)


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(0)
    permutation_counts = Counter(
        tuple(fisher_yates_shuffle(np.arange(4), rng)) for _ in range(24_000)
    )
    assert len(permutation_counts) == 24 and all(
        850 < count < 1_150 for count in permutation_counts.values()
    )


def test_writes_all_records_in_slot_order(spark, tmp_path):
    docs_df = create_documents_df(
        spark, [f"text {n}" for n in range(1_000)] + EDGE_CASE_TEXTS
    )
    written_rows = write_shards(
        docs_df, str(tmp_path / "out"), 5, bucket_bytes=40_000
    ).collect()
    assert sorted(row[:5] for row in written_rows) == sorted(docs_df.collect())
    assert_balanced_and_contiguous(written_rows, 5)
    files = sorted(Path(tmp_path, "out/shard=2").glob("*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert len(files) > 1 and slots == list(range(len(slots)))


def test_multiple_buckets_per_task_produce_identical_shards(spark, tmp_path):
    docs_df = create_documents_df(spark, [f"text {n}" for n in range(1_000)])
    written_df = write_shards(
        docs_df, str(tmp_path / "out"), 2, bucket_bytes=4_000, max_tasks=3
    )
    one_bucket_per_task_df = shuffle_into_shards(docs_df, 2, bucket_bytes=4_000)
    assert sorted(written_df.collect()) == sorted(one_bucket_per_task_df.collect())
    files = sorted(Path(tmp_path, "out/shard=1").glob("*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert len(files) == 2 and slots == list(range(500))


def test_order_is_random_and_depends_only_on_seed(spark):
    docs_df = create_documents_df(spark, ["same"] * 2_000)

    def get_shuffled_ids(df, seed):
        sharded_df = shuffle_into_shards(df, 3, seed=seed).select(
            "shard", "slot", "doc_id"
        )
        return [row.doc_id for row in sorted(sharded_df.collect())]

    baseline_ids = get_shuffled_ids(docs_df, 1)
    assert baseline_ids == get_shuffled_ids(docs_df.repartition(7), 1)
    assert abs(np.corrcoef(baseline_ids, get_shuffled_ids(docs_df, 2))[0, 1]) < 0.1
    assert abs(np.corrcoef(baseline_ids, range(2_000))[0, 1]) < 0.1


def test_duplicate_rows_do_not_skew_buckets(spark):
    rows = [(None, None)] * 3_000 + [(n // 2, "twice") for n in range(6_000)]
    sharded = shuffle_into_shards(table(spark, rows, DOCUMENTS_SCHEMA), 9)
    sharded = sharded.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(row[:2] for row in sharded) == Counter(rows)
    assert_balanced_and_contiguous(sharded, 9)
    assert max(Counter(row.task for row in sharded).values()) < 1_200
    assert len({(row.doc_id, row.shard) for row in sharded}) > 5_500


def test_preserves_extra_columns_of_any_name_and_type(spark):
    rows = [(1, None, "a"), (1, "a", None), (2, "b", "b"), (2, "b", "b")]
    docs_df = with_conflicting_columns(
        table(spark, rows, DOCUMENTS_SCHEMA)
    ).withColumns({"tags": F.expr("map('k', array(doc_id))"), "slot": F.lit("old")})
    sharded_rows = shuffle_into_shards(docs_df, 6).collect()
    assert sorted(str(row[:-2]) for row in sharded_rows) == sorted(
        str(r[:-1]) for r in docs_df.collect()
    )
    assert_balanced_and_contiguous(sharded_rows, 6)


def test_handles_empty_input_and_rejects_zero_shards(spark, tmp_path):
    assert (
        write_shards(create_documents_df(spark, []), str(tmp_path / "out"), 4).collect()
        == []
    )
    with pytest.raises(ValueError):
        shuffle_into_shards(create_documents_df(spark, []), 0)
