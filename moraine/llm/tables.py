"""Helpers for reading corpus tables and locating the corpus tokenizer."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from moraine.operators.sizing import repartition_if_small

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning small inputs so that even a single file uses all cores."""
    return repartition_if_small(read_table(spark, data_dir, "documents"), "doc_id")


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path to the standard tokenizer file. Defaults to the local directory set in ``TOKENIZER_DIR``."""
    base_dir = tokenizer_dir or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return f"{base_dir}/{TOKENIZER_FILE}"
