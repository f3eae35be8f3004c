"""Turns raw documents into training data, one written stage after another.

Each stage takes the session, the documents that the stage before kept and the
folder of the other tables. Stages but the last return documents in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellspark.llm import decontaminate, piece_lattice, simhash, toxicity
from wellspark.session import cut_lineage
from wellspark.sources.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score as toxic go; the model learns from the labels of the documents at hand."""
    return toxicity.drop_toxic(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group stays."""
    return simhash.keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return decontaminate.drop_leaks(docs, read_table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The kept documents as piece ids."""
    return piece_lattice.encode_corpus(docs, piece_lattice.Vocabulary.load())


STAGES = [
    ("toxicity", reject_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of all stages over the documents of ``folder``, each written to the shared folder and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
