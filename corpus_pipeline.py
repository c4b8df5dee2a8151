"""From raw documents to packed training sequences, in stages that each write a table and read it again."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwatch.llm.common import read_table, stored
from epiwatch.llm.jaccard_join import similar_documents
from epiwatch.llm.line_dedup import kept_lines
from epiwatch.llm.packing import pack_documents
from epiwatch.llm.phrase_dedup import without_repeats
from epiwatch.llm.toxicity import toxicity, trained_toxicity


def as_documents(edited: DataFrame, docs: DataFrame, cuts: str) -> DataFrame:
    """The columns of ``docs``; ``n_chars``, if there, is counted anew where the column ``cuts`` tells of a change."""
    changed = F.when(F.col(cuts) > 0, F.length("text").cast("long"))
    counted = {"n_chars": changed.otherwise(F.col("n_chars"))} if "n_chars" in docs.columns else {}
    return edited.withColumns(counted).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labels of ``folder``, doesn't reject."""
    model = trained_toxicity(docs, read_table(spark, folder, "labels"))
    return docs.where(toxicity(model, F.col("text")) < 0.5)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents; a line that several hold stays in the first of them only."""
    return as_documents(kept_lines(docs), docs, "n_dropped")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, and rows without id."""
    groups = similar_documents(docs, size=5, threshold=0.8)
    return docs.join(groups.where("component_id < doc_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, less passages that an earlier one holds."""
    return as_documents(without_repeats(docs), docs, "n_removed")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each piece of each document, and where it lies in the training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("shared lines", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each result is stored, so a later failure doesn't lose it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
