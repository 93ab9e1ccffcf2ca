"""File audits across multiple tables, based on their commit history and a storage listing.

``actions`` has one row per file that a commit added to or removed from a table, and ``listing``
has one row per file found in storage.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.operators.dedup import latest_per_key
from weirline.operators.joins import null_safe_join
from weirline.operators.ordering import with_running_total
from weirline.operators.packing import MAX_ITEMS_PER_TASK, assign_bins
from weirline.sinks.layout import SMALL_FILE_BYTES
from weirline.storage import materialize

REWRITE_JOB_BYTES = 1 << 30

_FILE_KEYS = ["table_name", "file_path"]
_PARTITION_KEYS = ["table_name", "dt"]


def get_latest_file_actions(actions: DataFrame) -> DataFrame:
    return latest_per_key(actions, _FILE_KEYS, ["table_version"])


def get_live_files(actions: DataFrame) -> DataFrame:
    """Return the files whose latest action is an add."""
    live_files = get_latest_file_actions(actions).filter("file_action = 'add'")
    return live_files.selectExpr(*_FILE_KEYS, "nullif(dt, '') AS dt", "size_bytes")


def plan_compaction_groups(
    actions: DataFrame,
    job_bytes: int = REWRITE_JOB_BYTES,
    files_per_task: int = MAX_ITEMS_PER_TASK,
) -> DataFrame:
    """Bin-pack each partition's live files, smallest first, into rewrite jobs of ``job_bytes``.

    Single-file groups need no rewrite. Because files are sorted by size, these groups always come
    last, so dropping them leaves no gaps in the group numbers.
    """
    candidates = get_live_files(actions).filter(F.col("size_bytes") < job_bytes)
    sort_keys = ["size_bytes", "file_path"]
    binned_files = assign_bins(
        candidates, _PARTITION_KEYS, sort_keys, "size_bytes", job_bytes, files_per_task
    )
    binned_files = materialize(binned_files, "compaction-plan")
    group_keys = [*_PARTITION_KEYS, "bin_no"]
    group_totals = binned_files.groupBy(*group_keys).agg(
        F.count("*").alias("group_files"), F.sum("size_bytes").alias("group_bytes")
    )
    return null_safe_join(
        binned_files, group_totals.filter("group_files > 1"), group_keys, "inner"
    ).selectExpr(
        *_FILE_KEYS,
        "dt",
        "size_bytes",
        "int(bin_no) AS group_no",
        "group_files",
        "group_bytes",
    )


def find_expired_files(
    listing: DataFrame, actions: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return listed files that no table has referenced since ``cutoff``, each with a ``reason``.

    Hidden files are excluded, as are tables with no commits, whose state is unknown.
    """
    candidates = listing.filter(
        (F.col("modified_at") < cutoff) & ~F.col("file_path").rlike(r"(^|/)[_.]")
    )
    latest_actions = get_latest_file_actions(actions).select(
        *_FILE_KEYS, "file_action", "committed_at"
    )
    reason = F.when(F.isnull("file_action"), "never_committed").when(
        (F.col("file_action") == "remove") & (F.col("committed_at") < cutoff), "removed"
    )
    expired_files = (
        candidates.join(latest_actions, _FILE_KEYS, "left")
        .select(
            "file_path",
            "table_name",
            "size_bytes",
            "modified_at",
            reason.alias("reason"),
        )
        .filter("reason IS NOT NULL")
    )
    return null_safe_join(
        expired_files,
        actions.select("table_name").distinct(),
        ["table_name"],
        "left_semi",
    )


def compute_commit_metrics(actions: DataFrame) -> DataFrame:
    """Compute the files and bytes each commit added and removed, and the resulting table size."""
    sign = "CASE file_action WHEN 'add' THEN 1 WHEN 'remove' THEN -1 END"
    agg_exprs = [
        "max(committed_at) AS committed_at",
        "max(commit_kind) AS commit_kind",
        "count_if(file_action = 'add') AS files_added",
        "sum(IF(file_action = 'add', size_bytes, 0)) AS bytes_added",
        "count_if(file_action = 'remove') AS files_removed",
        "sum(IF(file_action = 'remove', size_bytes, 0)) AS bytes_removed",
        f"""IF(count({sign}) = count({sign} * record_count),
               coalesce(sum({sign} * record_count), 0), NULL) AS net_records""",
    ]
    commits = actions.groupBy("table_name", "table_version").agg(
        *map(F.expr, agg_exprs)
    )
    with_table_size = with_running_total(
        commits,
        "table_bytes",
        F.expr("bytes_added - bytes_removed"),
        keys=["table_name"],
        order=["table_version"],
        blocks=[F.shiftright("table_version", 14)],
    )
    return with_table_size.withColumn(
        "rewrite_share", F.try_divide("bytes_removed", "bytes_added")
    )


def compute_file_health(actions: DataFrame, listing: DataFrame) -> DataFrame:
    """Summarize live files per partition, including counts of small, missing and resized files."""
    listed_files = listing.selectExpr(*_FILE_KEYS, "size_bytes AS listed_bytes")
    return (
        get_live_files(actions)
        .join(listed_files, _FILE_KEYS, "left")
        .groupBy(*_PARTITION_KEYS)
        .agg(
            F.count("*").alias("live_files"),
            F.sum("size_bytes").alias("live_bytes"),
            F.count_if(F.col("size_bytes") < SMALL_FILE_BYTES).alias("small_files"),
            F.count_if(F.isnull("listed_bytes")).alias("missing_files"),
            F.count_if(F.expr("listed_bytes != size_bytes")).alias("resized_files"),
        )
    )
