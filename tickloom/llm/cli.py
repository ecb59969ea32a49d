"""Command-line jobs for the corpus operators. Each reads stored input and writes its result to a new folder."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.arc_conversion import convert_arc_to_warc
from tickloom.llm.decontamination import drop_contaminated
from tickloom.llm.importance import resample_by_quality
from tickloom.llm.language import identify_languages, train_language_model
from tickloom.llm.line_dedup import dedup_batch
from tickloom.llm.line_index import LineIndex
from tickloom.llm.mixing import MixSettings, fixed_weights, plan_mixture
from tickloom.llm.personal_data import mask_personal_data
from tickloom.llm.quality_rules import classify_quality
from tickloom.llm.simhash import drop_near_duplicates
from tickloom.llm.url_filter import filter_urls
from tickloom.session import build_session
from tickloom.storage import SharedPath

_TABLES = {
    "docs": "documents with doc_id and text",
    "examples": "documents with doc_id, text and lang to learn from",
    "labels": "doc_id and a quality of 0 or 1",
    "benchmark": "test items with item_id and text",
    "pages": "web pages with page_id, url and html",
    "rules": "rules with action, host and path",
    "redirects": "the redirects that a crawler saw, with url and target",
}
_OPTIONAL_TABLES = {"redirects"}
_OPTIONS = {
    **{
        name: {
            "required": name not in _OPTIONAL_TABLES,
            "help": f"Parquet table of {description}",
        }
        for name, description in _TABLES.items()
    },
    "output": {"required": True, "help": "a new folder for the result"},
    "archives": {"required": True, "help": "folder of ARC files"},
    "index": {
        "required": True,
        "help": "folder of the lines seen so far; give the same one for each batch",
    },
    "weights": {
        "required": True,
        "type": json.loads,
        "help": 'weights by source, such as {"web": 5, "books": 2}',
    },
    "budget": {
        "type": float,
        "default": MixSettings.budget,
        "help": "size as a multiple of the input's words",
    },
    "block_words": {
        "type": int,
        "default": MixSettings.block_words,
        "help": "default: %(default)s",
    },
    "max_distance": {
        "type": int,
        "default": 2,
        "help": "differing bits that still link (default: %(default)s)",
    },
}


def languages(docs: DataFrame, examples: DataFrame, output: str) -> None:
    """Train a language identification model on the examples, then label or reject each document."""
    identify_languages(docs, train_language_model(examples)).write.parquet(output)


def dedup_lines(docs: DataFrame, index: str, output: str) -> None:
    """Remove lines already seen in earlier documents or batches, and add new lines to the index."""
    dedup_batch(docs, LineIndex(SharedPath(docs.sparkSession, index))).write.parquet(
        output
    )


def dedup_documents(docs: DataFrame, max_distance: int, output: str) -> None:
    """Keep one document from each cluster of near duplicates."""
    drop_near_duplicates(docs, max_distance=max_distance).write.parquet(output)


def decontaminate(docs: DataFrame, benchmark: DataFrame, output: str) -> None:
    """Drop documents that contain a benchmark item."""
    drop_contaminated(docs, benchmark).write.parquet(output)


def mask(docs: DataFrame, output: str) -> None:
    """Replace personal data (PII), including obfuscated forms, with a placeholder for its type."""
    mask_personal_data(docs).write.parquet(output)


def resample(docs: DataFrame, labels: DataFrame, output: str) -> None:
    """Resample documents, weighted by their similarity to those labelled high quality."""
    resample_by_quality(docs, labels).write.parquet(output)


def judge(docs: DataFrame, labels: DataFrame, output: str) -> None:
    """Learn quality rules from labels, and report which rule each document fails, if any."""
    classify_quality(docs, labels).write.parquet(output)


def judge_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None, output: str
) -> None:
    """Allow or block each page based on the rule matching its URL or an alias."""
    filter_urls(pages, rules, redirects).write.parquet(output)


def mix(
    docs: DataFrame,
    weights: Mapping[str, float],
    budget: float,
    block_words: int,
    output: str,
) -> None:
    """Pack documents into blocks, and assign the blocks to shards according to source weights."""
    settings = MixSettings(budget=budget, block_words=block_words)
    blocks_df = plan_mixture(docs, fixed_weights(weights), settings).blocks(docs)
    blocks_df.repartition("shard").sortWithinPartitions("shard", "slot").write.parquet(
        output
    )


def convert_arc(archives: str, output: str) -> None:
    """Convert ARC files to WARC, with revisit records for duplicate payloads."""
    convert_arc_to_warc(SparkSession.active(), archives, output)


JOBS = (
    languages,
    dedup_lines,
    dedup_documents,
    decontaminate,
    mask,
    resample,
    judge,
    judge_urls,
    mix,
    convert_arc,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(prog="python -m tickloom.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in inspect.signature(job).parameters:
            subparser.add_argument(f"--{name.replace('_', '-')}", **_OPTIONS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    job = args.pop("job")
    spark = build_session(args.pop("master"))
    if SharedPath(spark, args["output"]).exists():
        parser.error(f"{args['output']} exists already")
    tables = {
        name: spark.read.parquet(args[name])
        for name in _TABLES
        if args.get(name) is not None
    }
    job(**(args | tables))
