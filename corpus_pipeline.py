"""Prepares raw documents for training: filter, deduplicate, redact and pack.

Every stage takes (spark, docs, folder), where docs are the rows that the stage before left, and returns a DataFrame that is
stored before the next stage reads it. All stages but the last return the columns of `documents`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import jaccard_join, line_dedup, packing, secrets, toxicity
from adlens.llm.queries import TOXIC_FROM, table
from adlens.llm.storage import shared_folder
from adlens.llm.tokens import default_tokenizer


def _measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with n_chars as the length of the changed text."""
    return docs.select(*[F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, fitted to all labels, doesn't reject."""
    model = toxicity.train(docs, table(spark, folder, "labels"))
    return toxicity.score_documents(docs, model).where(F.col("score") < TOXIC_FROM).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that an earlier one has."""
    return _measured(line_dedup.drop_repeated_lines(docs), docs.columns)


def drop_similar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar ones, the one with the smallest doc_id."""
    return jaccard_join.one_of_each_group(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials replaced by their kind."""
    return _measured(secrets.redact_secrets(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packing.packed_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_similar_documents),
    ("secret scans", redact_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to `<folder>/documents.parquet` and returns what the last one gives."""
    docs, path = table(spark, folder, "documents"), f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
