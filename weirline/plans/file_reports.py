"""Maintenance planning for all tables in the dataset's commit logs and file listings."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from weirline.monitoring import files
from weirline.plans import shop
from weirline.settings import TableSettings

LISTED_AT = datetime(2025, 11, 5, tzinfo=UTC)


def compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each partition's small live files to compaction groups of at most 1 GiB."""
    return files.plan_compaction_groups(shop.read(spark, data_dir, "file_actions"))


def vacuum_orphans(
    spark: SparkSession,
    data_dir: str,
    retention_hours: int = TableSettings.vacuum_retention_hours,
) -> DataFrame:
    """Write the list of unreferenced files past the retention period that vacuum may delete."""
    expired_files = files.find_expired_files(
        shop.read(spark, data_dir, "stored_files"),
        shop.read(spark, data_dir, "file_actions"),
        cutoff=LISTED_AT - timedelta(hours=retention_hours),
    )
    return shop.write_and_read_back(expired_files, "deletion-list")


def commit_file_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the files added and rewritten by each table commit to identify expensive merges."""
    return files.compute_commit_metrics(shop.read(spark, data_dir, "file_actions"))


def table_file_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fragmentation and counts of missing or damaged live files for each partition."""
    listing = shop.read(spark, data_dir, "stored_files")
    return files.compute_file_health(
        shop.read(spark, data_dir, "file_actions"), listing
    )
