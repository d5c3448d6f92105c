"""From raw documents to a training mix: five stages, each working on what the one before kept.

STAGES lists (name, function); a function takes (spark, docs, folder) and
returns the documents that stay, with their columns.  `run` applies all stages
to a folder's `documents` table and stores every intermediate result in the
cluster's shared folder, so that a stage starts from a table and not from a
chain of recomputations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanrisk.llm import decontaminate, exact_dedup, mixing, near_copies, toxicity
from loanrisk.llm.tables import stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with toxic language go; the model learns from the folder's labels."""
    return toxicity.remove_toxic(docs, toxicity.fit_toxicity(docs, table(spark, folder, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, the row with the largest doc_id stays."""
    return exact_dedup.remove_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents linked by 80 % of common five-word shingles, the one with the smallest doc_id stays."""
    return near_copies.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat ten words in a row of a benchmark item go."""
    return decontaminate.remove_contaminated(docs, table(spark, folder, "benchmark"))


def sample_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents are sampled so that sources, languages and topics meet their token shares."""
    return mixing.sample_mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", sample_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of a folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
