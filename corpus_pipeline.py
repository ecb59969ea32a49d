"""Build a training mix from raw documents: language ID, deduplication, decontamination and mixing.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage returns documents except the last, which returns the mix as blocks of words. See the
operator docstrings for how nulls, empty texts and duplicate rows are handled. Columns outside the
documents schema are dropped, and every stage returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.decontamination import drop_contaminated
from tickloom.llm.language import drop_unidentified, train_language_model
from tickloom.llm.line_dedup import dedup_lines
from tickloom.llm.mixing import plan_mixture, round_robin_weights
from tickloom.llm.queries import SOURCE_WEIGHTS, is_held_out
from tickloom.llm.simhash import drop_near_duplicates
from tickloom.llm.tables import BENCHMARK, DOCUMENTS
from tickloom.storage import (
    TemporaryFolder,
    SharedPath,
    get_shared_folder,
    write_and_read,
)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the corpus's own labels and drop low-confidence documents."""
    docs = docs.select(DOCUMENTS.columns())
    return drop_unidentified(docs, train_language_model(docs.filter(~is_held_out())))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each line only in the first document containing it, and update ``n_chars`` if lines are dropped."""
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    deduped = dedup_lines(docs.select(DOCUMENTS.columns()))
    return deduped.withColumn("n_chars", n_chars).select(DOCUMENTS.columns())


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash Hamming distance of at most 2)."""
    return drop_near_duplicates(
        docs.select(DOCUMENTS.columns()), shingle_words=3, max_distance=2
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, or a long passage from one."""
    return drop_contaminated(
        docs.select(DOCUMENTS.columns()), BENCHMARK.read(spark, sf_dir)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into blocks and distribute the blocks across shards by source weight."""
    return plan_mixture(docs, round_robin_weights(*SOURCE_WEIGHTS)).blocks(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table and return the training mix.

    Each stage's output is materialized as Parquet in the shared folder, so losing an executor only
    recomputes tasks from one stage. An intermediate table is deleted once the next one is written.
    """
    docs = DOCUMENTS.read(spark, sf_dir)
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = TemporaryFolder(SharedPath(spark, get_shared_folder(spark)), name)
        docs = write_and_read(stage(spark, docs, sf_dir), str(stage_dir))
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs
