"""Test the built-in jobs and the pipeline on the sample corpus."""

import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    reference_components,
    table,
    with_conflicting_columns,
)
from tests.llm.test_simhash import reference_fingerprint
from weirline.llm import queries
from weirline.llm.__main__ import main
from weirline.llm.queries_sql import BENCHMARK_HITS_SQL
from weirline.storage import materialize


def read_rows_by_id(path):
    return {row["doc_id"]: row for row in pq.read_table(path).to_pylist()}


@pytest.fixture(scope="module")
def docs(sample_dir):
    return read_rows_by_id(f"{sample_dir}/documents.parquet")


@pytest.fixture(scope="module")
def labels(sample_dir):
    return read_rows_by_id(f"{sample_dir}/labels.parquet")


def collect_and_assert_deterministic(df):
    """Collect the rows and assert they are unchanged after dropping shuffle outputs and caches."""
    rows = df.collect()
    jsc = df.sparkSession.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert Counter(df.collect()) == Counter(rows)
    return rows


def run_per_document_job(job, spark, sample_dir, docs):
    rows = collect_and_assert_deterministic(job(spark, sample_dir))
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    return rows


def test_shuffled_shards(spark, sample_dir, docs):
    rows = run_per_document_job(queries.shuffled_shards, spark, sample_dir, docs)
    for row in rows:
        text = docs[row.doc_id]["text"].encode()
        assert (row.size, row.text_crc32) == (len(text) + 8, zlib.crc32(text))
    sizes = Counter(row.shard for row in rows)
    assert len(sizes) == 24 and max(sizes.values()) - min(sizes.values()) <= 1


def test_benchmark_contamination(spark, sample_dir, docs):
    conn = duckdb.connect()
    for name in ("documents", "benchmark"):
        conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    rows = run_per_document_job(
        queries.benchmark_contamination, spark, sample_dir, docs
    )
    assert sorted(rows) == sorted(conn.sql(BENCHMARK_HITS_SQL).fetchall())
    assert any(row.contaminated for row in rows)


def test_source_mix(spark, sample_dir, docs):
    rows = run_per_document_job(queries.source_mix, spark, sample_dir, docs)
    assert all(
        row.size == len(docs[row.doc_id]["text"].encode().split()) for row in rows
    )
    assert all(row.taken <= 2 * row.size for row in rows)
    targets = {docs[row.doc_id]["source"]: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if docs[row.doc_id]["source"] == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


@pytest.mark.parametrize(
    "job, label",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifier_predicts_held_out_labels(
    spark, sample_dir, docs, labels, job, label
):
    rows = run_per_document_job(job, spark, sample_dir, docs)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert sum(
        row.predicted == labels[row.doc_id][label] for row in eval_rows
    ) >= 0.9 * len(eval_rows)


def test_document_languages(spark, sample_dir, docs):
    rows = run_per_document_job(queries.document_languages, spark, sample_dir, docs)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    is_correct = [
        row.lang_pred == docs[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_simhash_duplicates(spark, sample_dir, docs):
    simhashes = {
        doc_id: reference_fingerprint(doc["text"]) for doc_id, doc in docs.items()
    }
    edges = [
        (a, b)
        for a in simhashes
        for b in simhashes
        if (simhashes[a] ^ simhashes[b]).bit_count() <= 4
    ]
    expected = [
        (n, f"{simhashes[n]:016x}", root)
        for n, root in reference_components(simhashes, edges).items()
    ]
    assert sorted(
        collect_and_assert_deterministic(queries.simhash_duplicates(spark, sample_dir))
    ) == sorted(expected)


def test_embedding_duplicates(spark, sample_dir):
    expected = duckdb.sql(
        f"""SELECT a.vec_id, count_if(list_cosine_similarity(a.embedding, b.embedding) >= 0.9) - 1
            FROM '{sample_dir}/embeddings.parquet' a, '{sample_dir}/embeddings.parquet' b
            GROUP BY 1"""
    )
    result_df = queries.embedding_duplicates(spark, sample_dir).select(
        "vec_id", "n_links"
    )
    assert sorted(collect_and_assert_deterministic(result_df)) == sorted(
        expected.fetchall()
    )


def test_document_licenses(spark, sample_dir, docs):
    markers = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "General Public License",
    }
    markers |= {"MIT": "MIT License", "proprietary": "All rights reserved"}
    rows = run_per_document_job(queries.document_licenses, spark, sample_dir, docs)
    for row in rows:
        expected = [
            family
            for family, marker in markers.items()
            if marker in docs[row.doc_id]["text"]
        ]
        assert row.licenses == (",".join(expected) or None)
    assert any(row.licenses for row in rows)


def test_url_verdicts_cli(spark, sample_dir, tmp_path):
    main(["url_verdicts", sample_dir, "--output", f"{tmp_path}/verdicts"])
    rows = spark.read.parquet(f"{tmp_path}/verdicts").collect()
    assert len(rows) == pq.read_metadata(f"{sample_dir}/pages.parquet").num_rows
    verdicts_by_rule = {
        rule.host + rule.path: {rule.verdict} for rule in queries.URL_RULES
    }
    assert all(
        row.verdict in verdicts_by_rule.get(row.rule, {"allow", "block"})
        for row in rows
    )


def test_pipeline_filters_deduplicates_and_shards(spark, sample_dir, docs):
    sharded_rows = collect_and_assert_deterministic(
        corpus_pipeline.run(spark, sample_dir)
    )
    scores = queries.quality_scores(spark, sample_dir).collect()
    high_quality_ids = {row.doc_id for row in scores if row.predicted}
    contaminated_rows = (
        queries.benchmark_contamination(spark, sample_dir)
        .filter("contaminated")
        .collect()
    )
    copy_counts = Counter(row.doc_id for row in sharded_rows)
    assert set(copy_counts) <= high_quality_ids - {
        row.doc_id for row in contaminated_rows
    }
    assert len(copy_counts) > len(docs) / 2 and set(copy_counts.values()) == {1, 2}
    assert len({docs[doc_id]["text"] for doc_id in copy_counts}) == len(copy_counts)
    assert all(row.text == docs[row.doc_id]["text"] for row in sharded_rows)
    assert len({(row.shard, row.slot) for row in sharded_rows}) == len(sharded_rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, sample_dir, docs, name, stage):
    rows = [tuple(doc.values()) for doc in docs.values()]
    rows += [*enumerate(EDGE_CASE_TEXTS, 1_000), (None, None), *rows[:5]]
    input_df = materialize(
        with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA)), "odd"
    )
    expected_columns = input_df.columns + ["shard", "slot"] * (name == "sharding")
    result_df = stage(spark, input_df, sample_dir)
    retained_rows = {row[: len(input_df.columns)] for row in result_df.collect()}
    assert result_df.columns == expected_columns
    assert len(retained_rows) > len(docs) / 2 and retained_rows <= set(
        input_df.collect()
    )
    empty_result_df = stage(spark, materialize(input_df.limit(0), "empty"), sample_dir)
    assert (empty_result_df.columns, empty_result_df.count()) == (expected_columns, 0)
