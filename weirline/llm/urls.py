"""Classify URLs using explicit rules and a tree of path templates learned per host.

The tree is built one path level at a time across all hosts, so no host has to fit in a single
task. Numbers and ids are first replaced with placeholders. At each level, branches merge into the
wildcard ``*`` if they are numerous and rare, or if their labels do not differ significantly from
their siblings'. A template is rejected if nearly all of its labelled pages are bad.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.functions.names import column, unique_column_name
from weirline.llm.skew import SALT_COLUMN, salted_join_groups, collect_salts
from weirline.llm.text import ascii_lower
from weirline.storage import RollingMaterializer

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_COUNT_COLUMNS = ("pages", "labelled", "bad")
# (pattern, placeholder) pairs for normalizing the variable parts of a path segment.
_PLACEHOLDERS = (
    (
        r"\b\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\b|\b\p{XDigit}{16,}\b",
        "{id}",
    ),
    (r"[0-9]+", "{n}"),
)


class Rule(NamedTuple):
    """A verdict that applies to URLs on a host or its subdomains with the path prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: str | Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A to Z.

    Both the host and the path are empty if the URL is null or has no ``://``.
    """
    return ascii_lower(
        F.regexp_extract(F.coalesce(column(url), F.lit("")), _URL_PATTERN, 1)
    )


def url_path(url: str | Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(column(url), F.lit("")), _URL_PATTERN, 2)


def longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return a struct of the longest matching ``rule`` and its ``verdict``, or null if none match.

    Ties are broken by the order of ``rules``.
    """
    candidates = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *candidates, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


@dataclass(frozen=True)
class TemplateTree:
    """Learns URL path templates and classifies them from page labels.

    A branch with fewer than ``rare_pages`` pages is rare, and a segment is treated as variable once
    there are ``many_branches`` siblings. Label rates differ significantly above a z-score of
    ``distinct_z``. Segments beyond ``max_depth`` are combined into the last level. Purity is the
    fraction of bad labels after adding ``smoothing`` pseudocounts, half of them bad.
    ``reject_purity`` must be greater than 0.5.
    """

    rare_pages: int = 3
    many_branches: int = 5
    distinct_z: float = 1.96
    max_depth: int = 6
    smoothing: float = 4.0
    reject_purity: float = 0.8

    def judge(
        self,
        pages: DataFrame,
        is_bad: Column,
        *,
        url: str = "url",
        page_id: str = "page_id",
    ) -> DataFrame:
        """Add each page's path ``template``, with the template's ``purity`` and ``rejected`` flag.

        ``is_bad`` is true or false for labelled pages and null otherwise. Every row is counted,
        including duplicates. Null or malformed URLs are grouped under the empty host. A template
        without labels has a purity of 0.5 and is not rejected.
        """
        leaf_col = unique_column_name("_leaf", pages)
        salt_by = F.xxhash64(column(page_id), column(url))
        segments = self._segments(url_path(url))
        leaf = F.struct(url_host(url).alias("host"), segments.alias("segments"))
        keyed = pages.withColumn(leaf_col, leaf)
        leaves = keyed.groupBy(F.col(leaf_col).alias("leaf")).agg(
            F.count("*").alias("pages"),
            F.count(is_bad).alias("labelled"),
            F.count_if(is_bad).alias("bad"),
            collect_salts(salt_by),
        )
        leaves = leaves.withColumnRenamed(SALT_COLUMN, "page_salts").select(
            "*", "leaf.*"
        )
        materializer = RollingMaterializer()
        leaves = materializer.store(leaves, "url-leaves")
        for level in range(leaves.agg(F.max(F.size("segments"))).first()[0] or 0):
            leaves = materializer.store(self._merge_level(leaves, level), "url-leaves")

        verdict_col = unique_column_name("_template", keyed)
        verdicts = self._verdicts(leaves).toDF(leaf_col, verdict_col, SALT_COLUMN)
        outputs = {
            field: F.col(verdict_col)[field]
            for field in ("template", "purity", "rejected")
        }
        return (
            salted_join_groups(keyed, verdicts, [leaf_col], salt_by)
            .withColumns(outputs)
            .drop(leaf_col, verdict_col)
        )

    def _segments(self, path: Column) -> Column:
        for pattern, placeholder in _PLACEHOLDERS:
            path = F.regexp_replace(path, pattern, placeholder)
        normalized = F.btrim(F.regexp_replace(path, "/+", "/"), F.lit("/"))
        return F.array_remove(F.split(normalized, "/", self.max_depth), "")

    def _merge_level(self, leaves: DataFrame, level: int) -> DataFrame:
        """Replace the segment at ``level`` with ``*`` in branches that should be merged."""
        parent_keys = ["host", "parent"]
        salt_by = F.col("leaf")
        df = leaves.withColumns(
            {
                "parent": F.slice("segments", 1, level),
                "segment": F.get("segments", level),
            }
        )
        branches = df.groupBy(*parent_keys, "segment").agg(
            *_sum_counts(), collect_salts(salt_by)
        )
        branches = branches.withColumnRenamed(SALT_COLUMN, "leaf_salts")
        has_segment = F.col("segment").isNotNull()
        is_rare = F.col("pages") < self.rare_pages
        has_labels = F.col("labelled") > 0
        siblings = branches.groupBy(*parent_keys).agg(
            F.count_if(has_segment & is_rare).alias("rare_branches"),
            F.count_if(has_segment & has_labels).alias("labelled_branches"),
            F.sum(F.when(has_segment, F.col("labelled"))).alias("all_labelled"),
            F.sum(F.when(has_segment, F.col("bad"))).alias("all_bad"),
            collect_salts(F.col("segment")),
        )
        is_variable = is_rare & (F.col("rare_branches") >= self.many_branches)
        min_peers = F.when(has_labels, 2).otherwise(self.many_branches)
        has_peers = F.col("labelled_branches") >= min_peers
        should_merge = has_segment & (is_variable | has_peers & ~self._stands_out())
        decisions = salted_join_groups(
            branches, siblings, parent_keys, F.col("segment")
        ).select(
            *parent_keys,
            "segment",
            should_merge.alias("merges"),
            F.col("leaf_salts").alias(SALT_COLUMN),
        )
        merged_segments = F.transform(
            "segments",
            lambda seg, i: F.when((i == level) & F.col("merges"), "*").otherwise(seg),
        )
        df = salted_join_groups(df, decisions, [*parent_keys, "segment"], salt_by)
        return df.withColumn("segments", merged_segments).select(*leaves.columns)

    def _stands_out(self) -> Column:
        """Test whether a branch's bad rate differs from its siblings' (two-proportion z-test)."""
        n_branch = F.col("labelled")
        n_others = F.col("all_labelled") - F.col("labelled")
        diff = F.try_divide("bad", n_branch) - F.try_divide(
            F.col("all_bad") - F.col("bad"), n_others
        )
        pooled = F.try_divide("all_bad", "all_labelled")
        variance = (
            pooled
            * (1 - pooled)
            * F.try_divide(n_branch + n_others, n_branch.cast("double") * n_others)
        )
        return F.coalesce(diff * diff > self.distinct_z**2 * variance, F.lit(False))

    def _verdicts(self, leaves: DataFrame) -> DataFrame:
        template_keys = ["host", "segments"]
        salt_by = F.col("leaf")
        templates = leaves.groupBy(*template_keys).agg(
            *_sum_counts(), collect_salts(salt_by)
        )
        purity = (F.col("bad") + self.smoothing / 2) / (
            F.col("labelled") + self.smoothing
        )
        verdict = F.struct(
            F.concat(F.lit("/"), F.array_join("segments", "/")).alias("template"),
            purity.alias("purity"),
            (purity >= self.reject_purity).alias("rejected"),
        )
        joined = salted_join_groups(
            leaves.drop(*_COUNT_COLUMNS), templates, template_keys, salt_by
        )
        return joined.select("leaf", verdict, "page_salts")


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
