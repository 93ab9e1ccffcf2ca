"""Run every built-in job on empty tables and on nulls, duplicates and conflicting column names."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    table,
    with_conflicting_columns,
)
from weirline.job_command import discover_jobs
from weirline.llm import queries

JOBS = discover_jobs(queries)
# The URLs are synthetic test data.
TABLES = {
    "documents": (
        DOCUMENTS_SCHEMA,
        [(n, prose(n, 30), "aa", f"source {n % 2}") for n in range(20)]
        + [(n, text, "bb") for n, text in enumerate(EDGE_CASE_TEXTS, 20)]
        + [(-(2**63), "y" * 300_000), (None, prose(1, 30)), (None, None)],
    ),
    "labels": (
        "doc_id long, quality int, toxic int",
        [(n, n % 2, n % 3 // 2) for n in range(1, 27)]
        + [(0, None, None), (None, 1, 1)],
    ),
    "benchmark": (
        "item_id long, text string",
        [(1, prose(1, 30)), (2, None), (None, "x")],
    ),
    "embeddings": (
        "vec_id long, embedding array<float>",
        [
            (1, [1.0, 2.0]),
            (2, [2.0, 4.1]),
            (3, None),
            (4, [None, 1.0]),
            (None, [1.0, 2.0]),
        ],
    ),
    "pages": (
        "page_id long, url string",
        [(1, "http://a.test/1"), (2, None), (None, "")],
    ),
}


@pytest.fixture(scope="module", params=[0, 2], ids=["empty", "every row twice"])
def copies(request):
    return request.param


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, copies):
    data_dir = str(tmp_path_factory.mktemp("odd corpus"))
    for name, (schema, rows) in TABLES.items():
        edge_case_df = with_conflicting_columns(table(spark, rows * copies, schema))
        edge_case_df.write.parquet(f"{data_dir}/{name}.parquet")

    def run_job(job):
        return job(spark, data_dir).collect()

    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run_job, job) for name, job in JOBS.items()}


@pytest.mark.parametrize("name", JOBS)
def test_job_output_covers_every_input_row(results, copies, name):
    expected_counts = {
        "embedding_duplicates": len(TABLES["embeddings"][1]) * min(copies, 1),
        "url_verdicts": len(TABLES["pages"][1]) * copies,
    }
    rows = results[name].result()
    assert len(rows) == expected_counts.get(name, len(TABLES["documents"][1]) * copies)
    assert all("mine" not in tuple(row) for row in rows)
    assert all(0 <= row.asDict().get("score", 0) <= 1 for row in rows)
