"""Jobs that run each operator on the full stored corpus and return a report with one row per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat,
    crc32,
    get,
    row_number,
    sha2,
    size,
)

from moraine.llm import quality_ranker
from moraine.llm.curriculum import plan_curriculum, build_ramp_schedule
from moraine.llm.decontamination import find_overlap
from moraine.llm.language import fit_language_model, with_language
from moraine.llm.license_scan import scan_licenses
from moraine.llm.line_rules import apply_line_rules
from moraine.llm.minhash import MinHash
from moraine.llm.near_duplicates import near_duplicate_components
from moraine.llm.tables import (
    END_OF_DOCUMENT_ID,
    read_documents,
    read_table,
    tokenizer_path,
)
from moraine.llm.token_shards import TokenCorpus, write_token_shards
from moraine.llm.toxicity import fit_toxicity, with_toxicity
from moraine.sources.folders import checkpoint, new_scratch_path

# Phrases that the licence report counts wherever they occur, even inside a more specific licence statement.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def quality_scores(
    spark: SparkSession, data_dir: str, keep_share: float = 0.85
) -> DataFrame:
    """Rank all documents using preferences derived from ``labels.quality``, with a fifth of the labels held out.

    ``score`` is the probability of good quality, ``predicted`` flags scores of at least 0.3, and ``kept`` flags the
    top-ranked ``keep_share`` of the corpus.
    """
    held_out = _assign_fold(5) == 0
    labels = _read_training_labels(spark, data_dir, "quality", held_out)
    features = checkpoint(
        quality_ranker.with_features(read_documents(spark, data_dir)).select(
            "doc_id", "features"
        )
    )
    weights = quality_ranker.fit_ranker(
        features, quality_ranker.preferences_from_labels(labels)
    )
    ranked = quality_ranker.flag_top_share(
        quality_ranker.with_strength(features, weights), keep_share
    )
    scored = quality_ranker.with_probability(ranked, labels)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        _binarize_score(0.3),
        "strength",
        "kept",
    )


def line_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text metrics, how much line-level cleaning removes, and whether it is kept."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return apply_line_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        size("failed_rules").alias("n_removed_lines"),
        "lost_share",
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, similarity_percent: int = 85
) -> DataFrame:
    """Report each document's near-duplicate group and whether it is kept after deduplication."""
    return near_duplicate_components(
        read_documents(spark, data_dir), MinHash(similarity_percent)
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report :data:`BASE_PHRASES` matches per document. ``labels`` combines their labels with the scan's final labels."""
    base_matches = F.filter(
        "detections", lambda detection: detection["pattern"].isin(*BASE_PHRASES)
    )

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches["label"]).alias("base_labels"),
        format_labels(concat(base_matches["label"], "labels")).alias("labels"),
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ``labels.toxic`` with a third held out, then score all documents. ``predicted`` flags scores >= 0.7."""
    held_out = _assign_fold(3) == 1
    documents = read_documents(spark, data_dir)
    model = fit_toxicity(
        documents, _read_training_labels(spark, data_dir, "toxic", held_out)
    )
    return with_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", _binarize_score(0.7)
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ``lang`` with a quarter held out, then predict the language of all documents."""
    held_out = _assign_fold(4) == 2
    documents = read_documents(spark, data_dir)
    model = fit_language_model(documents.filter(~held_out))
    return with_language(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words ``taken`` from each document under :func:`build_standard_schedule`, ordered by first use."""
    documents = read_documents(spark, data_dir)
    planned = plan_curriculum(documents, build_standard_schedule(documents)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(positions) AS taken",
        "positions",
    )
    # Checkpoint because a global sort reads its input twice, first to sample the range partition boundaries.
    return checkpoint(planned).orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the ``benchmark`` table and a digest of the matching item ids."""
    return find_overlap(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def token_shard_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token shards in ascending id order, and report their offsets, lengths and checksums.

    If ``output_dir`` is not set, the shards are written to a new directory under ``spark.checkpoint.dir``.
    """
    documents = read_table(spark, data_dir, "documents")
    shard_dir = output_dir or new_scratch_path(spark)
    return compute_checksums(
        write_token_shards(
            documents, shard_dir, tokenizer_path(tokenizer_dir), END_OF_DOCUMENT_ID
        )
    )


def build_standard_schedule(documents: DataFrame) -> DataFrame:
    """Build a ramp from a uniform mix, with mean weights cycling 1, 2, 3 over sources sorted by name (nulls last)."""
    source_rank = row_number().over(Window.orderBy(col("source").asc_nulls_last()))
    return build_ramp_schedule(
        documents.select("source")
        .distinct()
        .withColumn("weight", (source_rank - 1) % 3 + 1)
    )


def compute_checksums(corpus: TokenCorpus) -> DataFrame:
    """Read the shards back and return each document's offset, token count and the CRC-32 of its token ids."""
    return corpus.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col(label_col).alias("label"))
    )


def _binarize_score(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")
