"""Helpers for building small DataFrames of synthetic text."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "north": ("sk", "vor", "und", "hel", "grim", "ås", "tor"),
    "south": ("la", "mi", "ño", "ca", "ri", "bo", "sé"),
    "west": ("th", "wyn", "ff", "dd", "ae", "llw", "cy"),
}

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "hash",
    "line",
    "lines",
    "lost",
    "batch",
    "size",
    "pool",
    "offset",
    "words",
    "block",
    "row",
    "prediction",
    "score",
    "kept",
    "fingerprint",
    "component_id",
    "quality",
    "spans",
    "host",
    "rule",
    "item_id",
)


def generate_text(seed: int, n_words: int, language: str = "north") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those the operators use."""
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build documents from rows of ID, text and optional language and source, adding conflicting columns."""
    docs = table(spark, "doc_id long, text string, lang string, source string", rows)
    return with_conflicting_columns(
        docs.withColumn("n_chars", F.length("text").cast("long"))
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
