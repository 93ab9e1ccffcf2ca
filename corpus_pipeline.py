"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shuffle.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last preserve their input columns, regardless of name, and empty input produces empty
output. ``weirline.llm.queries`` describes the tables in ``sf_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.job_command import run_named_job
from weirline.llm import queries
from weirline.llm.decontamination import BenchmarkScan
from weirline.llm.mixing import explode_copies
from weirline.llm.sharding import shuffle_into_shards
from weirline.llm.simhash import drop_near_duplicates
from weirline.llm.text import split_on_whitespace, lexical_diversity
from weirline.storage import RollingMaterializer


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts."""
    return docs.filter(
        queries.train_corpus_quality_model(spark, docs, sf_dir).score()
        >= queries.QUALITY_THRESHOLD
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per SimHash near-duplicate group, even if ids repeat."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap benchmark passages."""
    return BenchmarkScan(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    ).without_documents()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source mix, emitting zero, one or two copies of each document.

    Sampling favors higher lexical diversity. Null is treated as a separate source.
    """
    tokenized_df = docs.select(
        F.struct("*").alias("doc"),
        "doc_id",
        "source",
        split_on_whitespace("text").alias("words"),
    )
    quality = lexical_diversity(F.col("words"))
    digest = F.xxhash64("doc.text")
    plan_df = queries.plan_corpus_mix(tokenized_df, F.size("words"), quality, digest)
    return explode_copies(plan_df).select("doc.*")


def shuffle_and_shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Copies of a document are shuffled independently."""
    return shuffle_into_shards(docs, queries.SHARDS)


STAGES = [
    ("quality", keep_good_quality),
    ("simhash_dedup", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("sharding", shuffle_and_shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents.

    Each stage's output is written to shared storage, read back and deleted once the next is stored.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    materializer = RollingMaterializer()
    for name, stage in STAGES:
        docs = materializer.store(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    run_named_job("corpus_pipeline", {"run": run}, None)
