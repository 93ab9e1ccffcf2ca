"""Tests for the built-in jobs CLI and for running every job against empty shop tables."""

import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import write_parquet_file, as_multiset
from weirline.plans import shop, tables
from weirline.plans.__main__ import main, load_builtin_jobs

FIXED_TABLES = ("schema_versions", "job_settings")


def test_help_lists_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert f"load_counts\n      {tables.load_counts.__doc__}" in help_text
    assert "cap_for_batches" not in help_text


def test_job_result_is_written_to_output_path(spark, sample_dir, tmp_path):
    main(["load_counts", sample_dir, "--output", f"{tmp_path}/counts"])
    output_df = spark.read.parquet(f"{tmp_path}/counts")
    assert as_multiset(output_df) == as_multiset(tables.load_counts(spark, sample_dir))


def test_all_jobs_handle_empty_tables(spark, sample_dir, tmp_path):
    for name, schema in shop.SCHEMAS.items():
        if name in FIXED_TABLES:
            shutil.copy(shop.get_dataset_path(sample_dir, name), tmp_path)
        else:
            write_parquet_file(shop.get_dataset_path(str(tmp_path), name), schema, [])
    jobs = load_builtin_jobs()
    with ThreadPoolExecutor(6) as pool:
        results = pool.map(
            lambda job: job(spark, str(tmp_path)).collect(), jobs.values()
        )
    jobs_with_rows = {name for name, rows in zip(jobs, results, strict=True) if rows}
    assert jobs_with_rows == {
        "grouped_topics_ingest",
        "load_counts",
        "orders_scheduled_runs",
        "schema_change_report",
        "settings_validation",
    }
