"""A Bloom filter over a table's keys, stored as a table so that it scales with the key count.

The filter is split into blocks of eight 64-bit words (Putze, Sanders and Singler, "Cache-, hash-
and space-efficient Bloom filters", 2007). A key sets one bit in each word of one block, so
building is an aggregation and probing is a join, and no machine ever holds the whole filter.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.functions.names import column
from weirline.operators.joins import null_safe_join
from weirline.storage import Folder, escape_glob

_WORD_COLUMNS = [f"_word{i}" for i in range(8)]
# 16 bits per key, for a false positive rate of about 0.1%.
_KEYS_PER_BLOCK = 32


class KeyBloomFilter:
    """A blocked Bloom filter persisted at a given path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def build(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Build and save a filter sized for the distinct keys in ``df``."""
        hashes = df.select(_hash_keys(keys).alias("_hash"))
        num_blocks = (
            hashes.agg(F.approx_count_distinct("_hash")).first()[0] // _KEYS_PER_BLOCK
            + 1
        )
        blocks = hashes.groupBy(F.pmod("_hash", F.lit(num_blocks)).alias("_block"))
        blocks = blocks.agg(
            *(
                F.bit_or(_bit_mask(word_col)).alias(word_col)
                for word_col in _WORD_COLUMNS
            )
        )
        blocks.write.parquet(self._folder.path("blocks"))
        self._folder.write_json(
            "filter.json", {"keys": list(keys), "blocks": num_blocks}
        )

    def probe(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col``: true if a row's key may be present, false if definitely absent."""
        metadata = self._folder.read_json("filter.json")
        schema = ", ".join(f"{name} bigint" for name in ("_block", *_WORD_COLUMNS))
        blocks = self._spark.read.schema(schema).parquet(
            escape_glob(self._folder.path("blocks"))
        )
        hashed = df.withColumn("_hash", _hash_keys(metadata["keys"]))
        bucketed = hashed.withColumn(
            "_block", F.pmod("_hash", F.lit(metadata["blocks"]))
        )
        all_bits_set = reduce(
            operator.and_,
            (F.col(w).bitwiseAND(_bit_mask(w)) != 0 for w in _WORD_COLUMNS),
        )
        joined = null_safe_join(bucketed, blocks, ["_block"], "left")
        return joined.withColumn(output_col, all_bits_set.eqNullSafe(True)).drop(
            "_hash", "_block", *_WORD_COLUMNS
        )


def _hash_keys(keys: Sequence[str]) -> Column:
    """Hash keys as strings, so that widening a key column does not invalidate the filter."""
    return F.xxhash64(*(column(key).cast("string") for key in keys))


def _bit_mask(word_col: str) -> Column:
    return F.expr(
        f"shiftleft(1L, int(shiftright(xxhash64(_hash), {6 * _WORD_COLUMNS.index(word_col)}) & 63))"
    )
