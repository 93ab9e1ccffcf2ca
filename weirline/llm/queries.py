"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text), ``embeddings`` (vec_id,
embedding) and ``pages`` (page_id, url). Classifier jobs exclude one fold of the documents from
training and flag it as ``held_out``, so that accuracy can be evaluated from the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.llm.decontamination import BenchmarkScan
from weirline.llm.embeddings import find_near_duplicate_vectors
from weirline.llm.language import fit_language_model
from weirline.llm.licenses import fit_license_model
from weirline.llm.mixing import plan_mix, assign_cyclic_weights
from weirline.llm.quality import QualityModel, fit_quality_model
from weirline.llm.sharding import write_shards
from weirline.llm.simhash import find_near_duplicates
from weirline.llm.text import split_on_whitespace, lexical_diversity
from weirline.llm.toxicity import fit_toxicity_model
from weirline.llm.urls import (
    Rule,
    TemplateTree,
    longest_matching_rule,
    url_host,
    url_path,
)
from weirline.storage import materialize, new_work_path

SHARDS = 24
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE, MAX_EPOCHS = 1.5, 2
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
# Hostname keywords that label a page as a bad example when training the URL templates.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 24 shards with equal row counts and list the rows written.

    ``size`` is the text length in bytes plus 8, and ``law`` is the shard balancing strategy.
    """
    docs = read_table(spark, data_dir, "documents")
    return write_shards(docs, new_work_path(spark, "shards"), SHARDS).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8).alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 13-grams from the benchmark.

    ``items_sha256`` is a hash of the matched item ids, sorted as strings and joined with commas.
    """
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    report = BenchmarkScan(docs, benchmark).report()
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 3, 1, 2 to 150% of total words, capped at two epochs."""
    tokenized = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        F.xxhash64("text").alias("digest"),
        split_on_whitespace("text").alias("words"),
    )
    doc_stats = tokenized.withColumns(
        {
            "size": F.size("words").cast("long"),
            "quality": lexical_diversity(F.col("words")),
        }
    )
    doc_stats = materialize(doc_stats.drop("words"), "document-sizes")
    mix_plan = plan_corpus_mix(
        doc_stats, F.col("size"), F.col("quality"), F.col("digest")
    )
    sampled_size = (F.col("copies") * F.col("size")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_size, "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on positive and unlabelled examples."""
    docs = read_table(spark, data_dir, "documents")
    return _with_predictions(
        docs,
        train_corpus_quality_model(spark, docs, data_dir).score(),
        QUALITY_THRESHOLD,
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings linked by a cosine similarity of at least 0.9 and keep one per cluster."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by SimHash fingerprints within a Hamming distance of 4."""
    clusters = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-confidence predictions."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    prediction = fit_language_model(docs.filter(~held_out)).identify().alias("found")
    return docs.select("doc_id", prediction).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.rejected",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licence families detected in each document and the matching paragraphs."""
    docs = read_table(spark, data_dir, "documents")
    findings = docs.select(
        "doc_id", fit_license_model(docs).findings().alias("findings")
    )
    families = F.array_join(F.sort_array(F.array_distinct("findings.family")), ",")
    return findings.select(
        "doc_id",
        F.nullif(families, F.lit("")).alias("licenses"),
        F.size("findings").alias("n_notices"),
        F.to_json("findings").alias("notices"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest matching rule, falling back to its path template.

    The templates are trained on pages that match a rule or have a spam keyword in their hostname.
    """
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", url_host("url").alias("host"), url_path("url").alias("path")
    )
    pages = pages.withColumn(
        "fit", longest_matching_rule(F.col("host"), F.col("path"), URL_RULES)
    )
    is_spam = F.arrays_overlap(F.split("host", "[^a-z]+"), F.lit(list(SPAM_WORDS)))
    is_bad = F.coalesce(F.col("fit.verdict") == "block", F.when(is_spam, True))
    verdict = F.coalesce(
        "fit.verdict", F.when(F.col("rejected"), "block").otherwise("allow")
    )
    classified = TemplateTree().judge(pages, is_bad).withColumn("verdict", verdict)
    return classified.select(
        "page_id", "host", "path", "fit.rule", "verdict", "template", "purity"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity from the character n-grams of its words."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, _read_training_labels(spark, data_dir))
    return _with_predictions(docs, model.score(), TOXICITY_THRESHOLD)


def train_corpus_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train a quality model on ``docs`` using the positive labels outside the held-out fold."""
    return fit_quality_model(
        docs, _read_training_labels(spark, data_dir).filter("quality = 1")
    )


def plan_corpus_mix(
    docs: DataFrame, size: Column, quality: Column, digest: Column
) -> DataFrame:
    """Run ``plan_mix`` with this corpus's weights and limits. ``digest`` is a hash of the text."""
    return plan_mix(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        size=size,
        quality=quality,
        total_share=MIX_SHARE,
        max_epochs=MAX_EPOCHS,
        identity=["doc_id", digest],
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~_in_fold(0, of=5))


def _with_predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold
