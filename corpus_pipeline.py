"""Convert raw documents to token shards: clean, deduplicate, decontaminate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the input tables. All stages
except the last preserve the input columns, updating ``n_chars`` when the text changes. Every stage accepts an empty
DataFrame.

Usage: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    input_file_block_start,
    input_file_name,
    monotonically_increasing_id,
    regexp_extract,
    struct,
    when,
)

from moraine.llm.curriculum import expand_to_training_order, plan_curriculum
from moraine.llm.decontamination import find_overlap
from moraine.llm.jobs import compute_checksums, build_standard_schedule
from moraine.llm.line_rules import apply_line_rules
from moraine.llm.near_duplicates import drop_near_duplicates
from moraine.llm.tables import END_OF_DOCUMENT_ID, read_table, tokenizer_path
from moraine.llm.token_shards import write_token_shards
from moraine.operators.sizing import repartition_if_small
from moraine.session import build_session
from moraine.sources.folders import Location, new_scratch_path

_READ_COLUMNS = ("doc_id", "text", "source", "n_chars")


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove menu, boilerplate and noise lines, and drop rejected documents, including null and empty ones."""
    return _with_clean_text(
        apply_line_rules(_prepare_documents(docs)).filter("kept"), docs
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% five-word shingle similarity, keeping the lowest ID in each group.

    Documents with no words or no ID are retained. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(repartition_if_small(docs, "doc_id"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% ``benchmark`` overlap, and remove the overlapping text from the rest.

    Documents with null or empty text and duplicate rows are preserved.
    """
    overlap_df = find_overlap(
        _prepare_documents(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _with_clean_text(overlap_df.filter("NOT contaminated"), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times according to the curriculum, and sort into training order.

    A null source is treated as its own source. Documents with no words are excluded, and duplicate rows are treated
    as separate documents.
    """
    curriculum_df = plan_curriculum(
        _prepare_documents(docs), build_standard_schedule(docs)
    )
    return _restore_columns(expand_to_training_order(curriculum_df), docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token shards, then read them back to return each document's position and checksum.

    Documents are written in storage order, which matches the curriculum order. Every row is written; null or empty
    text produces only the end-of-document token. ``folder`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    positioned_df = docs.select("doc_id", "text", _stored_row_position().alias("place"))
    folder = folder or new_scratch_path(spark)
    return compute_checksums(
        write_token_shards(
            positioned_df, folder, tokenizer_path(), END_OF_DOCUMENT_ID, order=["place"]
        )
    )


STAGES = [
    ("quality_rules", clean_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table.

    Each stage writes Parquet to ``<output_dir>/<stage>`` for the next stage to read. Shards are written to a new
    directory under ``<output_dir>/shards``. Rerunning with the same ``output_dir`` resumes an interrupted run after
    its last completed stage. ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or new_scratch_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        if stage_fn is write_tokens:
            stage_fn = partial(
                write_tokens, folder=new_scratch_path(spark, f"{output_dir}/shards")
            )
        docs = _load_or_compute(
            spark, f"{output_dir}/{stage_name}", partial(stage_fn, spark, docs, sf_dir)
        )
    return docs


def _load_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table referenced by the ``<folder>/_COMPLETE`` marker.

    If the marker is missing, compute the table and write it to a new subdirectory first.
    """
    marker = Location(spark, f"{folder}/_COMPLETE")
    if not marker.exists():
        path = new_scratch_path(spark, folder)
        compute().write.parquet(path)
        marker.create_with(path.rpartition("/")[2])
    return spark.read.parquet(f"{folder}/{marker.read_text()}")


def _internal_column_names(docs: DataFrame) -> list[str]:
    return [
        name if name in _READ_COLUMNS else f"carried_{index}"
        for index, name in enumerate(docs.columns)
    ]


def _prepare_documents(docs: DataFrame) -> DataFrame:
    """Rename passthrough columns to avoid operator name collisions, and repartition small inputs to use all cores."""
    return repartition_if_small(docs.toDF(*_internal_column_names(docs)), "doc_id")


def _restore_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    return df.select(*_internal_column_names(docs)).toDF(*docs.columns)


def _with_clean_text(df: DataFrame, docs: DataFrame) -> DataFrame:
    column_updates = {"text": col("clean_text")}
    if "n_chars" in docs.columns:
        length = F.length("clean_text").cast(docs.schema["n_chars"].dataType)
        column_updates["n_chars"] = when(
            col("clean_text") != col("text"), length
        ).otherwise(col("n_chars"))
    return _restore_columns(df.withColumns(column_updates), docs)


def _stored_row_position() -> Column:
    """Build a sort key (part number, file, split, row) that recovers the row order of a sorted Spark output."""
    part_number = regexp_extract(input_file_name(), r"part-(\d+)[^/]*$", 1).try_cast(
        "long"
    )
    return struct(
        part_number,
        input_file_name(),
        input_file_block_start(),
        monotonically_increasing_id(),
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn the documents of a data folder into token shards."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir).agg(
        count("*"), F.sum("n_tokens")
    ).show()
