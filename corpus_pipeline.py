"""A corpus made ready for training, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written and read again before the next one. All but the last keep the columns
of `documents`. Stages that run Python functions bound the bytes of text that
these get at once, by a setting of the session that stays.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wardline.llm import decontamination, language, near_duplicates, packing, personal_data
from wardline.llm.queries import TOKENIZER
from wardline.llm.tables import read_table, write_once
from wardline.session import RECOMMENDED_CONF

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _bound_batches(spark: SparkSession) -> None:
    spark.conf.set(BATCH_BYTES, RECOMMENDED_CONF[BATCH_BYTES])


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents in any of the languages that the labels name."""
    _bound_batches(spark)
    return language.keep_identified(docs, language.train_language_model(docs), language.train_letter_model(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    _bound_batches(spark)
    return near_duplicates.keep_one_per_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents that hold no benchmark passage."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mask_identifiers(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data in the texts."""
    return personal_data.mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the texts into training sequences, one row per piece."""
    _bound_batches(spark)
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", mask_identifiers),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = write_once(stage(spark, docs, tables_dir), name)
    return docs
