"""List files in storage and read tables from their manifests, as an external reader would."""

from __future__ import annotations

import json
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirline.operators.joins import create_lookup_table
from weirline.session import create_empty_df
from weirline.storage import Folder, count_input_files, escape_glob


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list non-hidden files with relative path, size, modification time and URI."""
    folder = Folder(spark, path)
    binary_df = spark.read.load(
        escape_glob(folder.uri), "binaryFile", recursiveFileLookup=True
    )
    files_df = binary_df.select(
        F.substr("path", F.lit(len(folder.uri) + 2)).alias("file_path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )
    # Spark lists empty files but skips them when scanning, so add them back.
    if files_df.count() < count_input_files(binary_df):
        paths = (unquote(urlsplit(uri).path) for uri in binary_df.inputFiles())
        relative_paths = [
            (path.removeprefix(f"{folder.bare_path}/"),) for path in paths
        ]
        empty_files_df = create_lookup_table(
            spark, relative_paths, "file_path string"
        ).join(files_df, "file_path", "left_anti")
        mtimes = [
            (name, folder.modified_ms(name))
            for (name,) in empty_files_df.toLocalIterator()
        ]
        mtimes = create_lookup_table(spark, mtimes, "file_path string, ms long")
        files_df = files_df.union(
            mtimes.select("file_path", F.lit(0), F.timestamp_millis("ms"))
        )
    return files_df.withColumn("uri", F.concat(F.lit(f"{folder.uri}/"), "file_path"))


def read_from_manifests(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the Parquet files listed in the latest commit's manifests, as any external tool can."""
    history_df = spark.read.text(escape_glob(f"{table_path}/_history"))
    latest_commit = json.loads(
        history_df.select(F.max_by("value", "_metadata.file_name")).first()[0]
    )
    schema = StructType.fromJson(latest_commit["schema"])
    data_dir = f"{table_path}/data"
    manifest_paths = [
        escape_glob(f"{table_path}/{name}") for name in latest_commit["file_lists"]
    ]
    if not manifest_paths:
        return create_empty_df(spark, schema)
    manifest_entries = spark.read.json(manifest_paths, "path string").collect()
    paths = [escape_glob(f"{data_dir}/{entry.path}") for entry in manifest_entries]
    return spark.read.load(paths, "parquet", schema, basePath=data_dir).to(schema)
