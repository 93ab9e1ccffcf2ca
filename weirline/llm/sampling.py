"""Bounded training samples for classifiers. These are the only texts collected to the driver."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.functions.names import column
from weirline.llm.skew import broadcast_if_small, uniform
from weirline.storage import materialize

# Maximum fraction of a sample's byte limit that a single text may use.
_MAX_SHARE = 1 / 16


class SampleLimit(NamedTuple):
    """Maximum row count and total text size, in bytes, of a training sample."""

    rows: int
    size: int


class Sample(NamedTuple):
    """Untruncated texts in random order, with each text's class as an index into ``labels``."""

    texts: pa.Array
    classes: np.ndarray
    labels: list


def labelled_digests(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Compute ``text_digests`` with labels from a separate table, without shuffling any text."""
    doc_labels = labels.select(column(doc_id).alias("id"), column(label).alias("label"))
    digests = text_digests(docs, doc_id, text).withColumnRenamed("label", "id")
    return digests.join(doc_labels.distinct(), "id").drop("id")


def text_digests(docs: DataFrame, label: str | Column, text: str = "text") -> DataFrame:
    """Return each text's hash, byte size and ``label``, as input for ``draw_sample``."""
    text_col = column(text).cast("string")
    return docs.select(
        F.xxhash64(text_col).alias("digest"),
        F.octet_length(text_col).alias("size"),
        column(label).alias("label"),
    )


def draw_sample(
    docs: DataFrame,
    digests: DataFrame,
    bound: SampleLimit,
    seed: int,
    text: str = "text",
) -> Sample:
    """Collect a sample that is roughly balanced across labels and fits within ``bound``.

    Rows are selected from ``digests`` by a seeded hash, so the result is independent of
    partitioning. Texts are deduplicated per label, so duplicates cannot dominate the sample.
    Null labels, null or empty texts, and texts too large for the bound are excluded.
    """
    is_eligible = (
        F.col("size").between(1, bound.size * _MAX_SHARE) & F.col("label").isNotNull()
    )
    candidates = materialize(
        digests.filter(is_eligible).distinct(), "sample-candidates"
    )
    label_counts = broadcast_if_small(
        candidates.groupBy("label").agg(F.count("*").alias("total"))
    )
    sort_key = uniform(seed, "digest", "label") * F.col("total")
    sampled = collect_stratified_sample(
        candidates.join(label_counts, "label"), sort_key, bound.rows
    )
    sampled = sampled.filter(np.cumsum(sampled["size"].to_numpy()) <= bound.size)

    labels = sampled["label"].to_pylist()
    label_to_index = {label: index for index, label in enumerate(sorted(set(labels)))}
    return Sample(
        _fetch_texts(docs.select(column(text).cast("string").alias("text")), sampled),
        np.array([label_to_index[label] for label in labels], np.intp),
        list(label_to_index),
    )


def collect_stratified_sample(
    df: DataFrame, sort_key: Column, num_rows: int
) -> pa.Table:
    """Collect the ``num_rows`` rows with the lowest ``sort_key``.

    ``sort_key`` is a uniform random value times the size of the row's stratum, so a stratum's n-th
    lowest key is close to n. Higher keys are filtered out during the scan, because a plain top-n
    would send n rows from every partition to a single task.
    """
    return (
        df.filter(sort_key < 2 * num_rows + 100)
        .orderBy(sort_key)
        .limit(num_rows)
        .toArrow()
    )


def _fetch_texts(texts: DataFrame, sampled: pa.Table) -> pa.Array:
    """Look up the text for each sampled digest, preserving the sample order."""
    if not sampled.num_rows:
        return pa.array([], pa.string())
    join_keys = ["digest", "size"]
    sampled_df = F.broadcast(
        texts.sparkSession.createDataFrame(sampled.select(join_keys))
    )
    keyed = texts.withColumns(
        {"digest": F.xxhash64("text"), "size": F.octet_length("text")}
    )
    matched = (
        keyed.join(sampled_df, join_keys, "left_semi")
        .distinct()
        .toArrow()
        .sort_by("digest")
    )
    indices = np.searchsorted(
        matched["digest"].to_numpy(), sampled["digest"].to_numpy()
    )
    return matched["text"].take(indices).combine_chunks().cast(pa.string())
