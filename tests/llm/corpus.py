"""Helpers for building small test corpora. All words and texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": "ba ko ri tan mel ush ing tho wer ab".split(),
    "bb": "sch ung keit zu ö ver pf ach ie tz".split(),
    "cc": "eau oi ré que è ment ç ou aux vi".split(),
}
# Column names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = """id key words size score weight label digest bucket draw check copies run copy hash
    window width start hit items leaf host node target root fingerprint component_id signals trusted
    doc c0 epoch _key _key0 _salt _part _hits _source _leaf _template _n_words _pieces
    a.b""".split()


def prose(seed, words, lang="aa"):
    rng, tokens = random.Random(f"{seed} {lang}"), []
    while len(tokens) < words:
        sentence = [
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
            for _ in range(min(rng.randint(5, 16), words - len(tokens)))
        ]
        tokens += f"{' '.join(sentence).capitalize()}.".split()
    return " ".join(tokens)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "!!! 123",
    "İẞ 𝒳𝒴 \x00  ",
    prose("long", 60_000),
]


def table(spark, rows, ddl):
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_documents_df(spark, texts):
    return table(spark, list(enumerate(texts)), DOCUMENTS_SCHEMA)


def with_conflicting_columns(df):
    missing_columns = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.select("*", *(F.lit("mine").alias(name) for name in missing_columns))


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component using label propagation."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels


def values(spark, texts, column_fn):
    """Evaluate ``column_fn("text")`` for each text and return the results in input order."""
    rows = (
        create_documents_df(spark, texts).select("doc_id", column_fn("text")).collect()
    )
    return [row[1] for row in sorted(rows, key=lambda row: row[0])]
