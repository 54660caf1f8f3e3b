"""Near-duplicate removal with b-bit MinHash.

1. Compute LSH band keys and a packed signature of a few dozen bytes for each text in a single pass.
2. Deduplicate identical shingle sets, keeping the minimum id, so exact duplicates need no further comparison.
3. Compare signatures bitwise within each LSH bucket to group likely near-duplicates into candidate clusters.
4. Re-read only the texts in candidate clusters and verify their matches against the full shingle sets.

Buckets and clusters of any size are split into blocks and never truncated; see ``components_within_groups``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, first

from moraine.llm.columns import (
    apply_text_udf,
    slice_by_bytes,
    sanitize_text,
    with_struct_fields,
)
from moraine.llm.components import (
    components_within_groups,
    connected_components,
    with_component,
)
from moraine.llm.minhash import MinHash
from moraine.operators.joins import lookup_join
from moraine.sources.folders import checkpoint, scratch_folder, stage

# Broadcast up to this many ids (about 30 MB as a hash table) when filtering texts; above that, use a shuffle join.
MAX_BROADCAST_IDS = 1_000_000

_SKETCH_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "set_hash": pa.binary(),
        "bands": pa.list_(pa.int64()),
        "signature": pa.binary(),
    }
)


def near_duplicate_components(
    documents: DataFrame, minhash: MinHash = MinHash(), block_documents: int = 1024
) -> DataFrame:
    """Return one row per integer ``doc_id``, with ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the minimum id in a connected component of near-duplicates, and only that document is kept.
    Null texts and texts without words have no shingles and no edges. Rows with the same id are treated as one document,
    with the edges of all their texts and the largest shingle count. Rows with a null id are ignored. Each block holds
    about ``block_documents`` documents, with long texts weighted as one document per thousand shingles.
    """
    texts = documents.select(col("doc_id").cast("long").alias("node"), "text").filter(
        "node IS NOT NULL"
    )
    with scratch_folder(documents.sparkSession) as scratch:
        sketched_df = with_struct_fields(
            texts,
            apply_text_udf(partial(_compute_sketches, minhash), _SKETCH_TYPE, "text"),
        )
        sketches = stage(sketched_df.drop("text"), scratch)
        duplicate_edges, unique_sketches = _deduplicate_shingle_sets(
            sketches.filter("n_shingles > 0"), scratch
        )

        buckets = unique_sketches.selectExpr(
            "explode(bands) AS group", "node", "1 AS weight"
        )
        signatures = unique_sketches.selectExpr("node", "signature AS payload")
        signature_matcher = partial(
            _build_signature_matcher, minhash, minhash.least_estimate
        )
        clusters = components_within_groups(
            buckets, signatures, signature_matcher, block_documents, scratch
        )

        shingle_counts = sketches.groupBy("node").agg(
            F.max("n_shingles").alias("n_shingles")
        )
        nodes = clusters.union(
            clusters.select("component", "component").distinct()
        ).join(shingle_counts, "node")
        members = stage(
            nodes.selectExpr(
                "component AS group", "node", "ceil(n_shingles / 1000) AS weight"
            ),
            scratch,
        )
        payloads = _filter_by_nodes(texts, members.select("node")).select(
            "node", sanitize_text("text").alias("payload")
        )
        verifier = partial(_build_exact_matcher, minhash, minhash.least_estimate)
        edges = components_within_groups(
            members,
            stage(payloads.distinct(), scratch),
            verifier,
            block_documents,
            scratch,
        )

        labelled_df = with_component(
            shingle_counts,
            connected_components(edges.unionByName(duplicate_edges), scratch),
        )
        return checkpoint(
            labelled_df.selectExpr(
                "node AS doc_id",
                "n_shingles",
                "component AS component_id",
                "node = component AS kept",
            )
        )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the documents kept by :func:`near_duplicate_components` and those with a null id, with all columns.

    Rows with the same id and text are also deduplicated.
    """
    duplicate_ids = (
        near_duplicate_components(documents, minhash)
        .filter("NOT kept")
        .select("doc_id")
    )
    filtered_df = documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    return filtered_df.dropDuplicates(["doc_id", "text"])


def _deduplicate_shingle_sets(
    sketches: DataFrame, scratch: str
) -> tuple[DataFrame, DataFrame]:
    """Return edges from exact duplicates to their set's minimum id, and one sketch per set keyed by that id."""
    aggregated_df = sketches.groupBy("set_hash").agg(
        F.min("node").alias("node"),
        count("*").alias("copies"),
        *(first(name).alias(name) for name in ("bands", "signature")),
    )
    unique_sketches = stage(aggregated_df, scratch)
    duplicate_sets = stage(
        unique_sketches.filter("copies > 1").selectExpr(
            "set_hash", "node AS component"
        ),
        scratch,
    )
    edges = lookup_join(
        sketches.select("set_hash", "node"),
        duplicate_sets,
        ["set_hash"],
        "inner",
        salt_by="node",
    )
    return (
        edges.filter("node != component").select("node", "component"),
        unique_sketches,
    )


def _filter_by_nodes(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    return texts.join(
        broadcast(nodes) if nodes.count() <= MAX_BROADCAST_IDS else nodes,
        "node",
        "left_semi",
    )


def _compute_sketches(minhash: MinHash, texts: pa.Array) -> pa.Array:
    shingles, offsets = minhash.shingle_sets(texts)
    min_hashes = minhash.minima_of(shingles, offsets)
    columns = [
        np.diff(offsets),
        [
            xxhash.xxh3_128_digest(shingle_set.tobytes())
            for shingle_set in np.split(shingles, offsets[1:-1])
        ],
        list(minhash.band_keys(min_hashes)),
        [signature.tobytes() for signature in minhash.pack(min_hashes)],
    ]
    return pa.StructArray.from_arrays(columns, _SKETCH_TYPE.names)


def _build_signature_matcher(
    minhash: MinHash, least_estimate: float, packed: pa.Array
) -> Callable:
    signatures = np.frombuffer(b"".join(packed.to_pylist()), np.uint64).reshape(
        len(packed), minhash.bits, -1
    )
    return lambda row, indices: indices[
        minhash.estimate(signatures[row], signatures[indices]) > least_estimate
    ]


def _build_exact_matcher(
    minhash: MinHash, least_estimate: float, texts: pa.Array
) -> Callable:
    batches = [
        minhash.shingle_sets(texts[batch_slice])
        for batch_slice in slice_by_bytes(texts)
    ]
    sets = [
        shingle_set
        for shingles, offsets in batches
        for shingle_set in np.split(shingles, offsets[1:-1])
    ]
    # Prefiltering by signature only pays off when each text is compared against many candidates.
    signatures = None
    if len(sets) > minhash.minima // 4:
        signatures = np.concatenate(
            [minhash.pack(minhash.minima_of(*batch)) for batch in batches]
        )

    def find_matches(row: int, indices: np.ndarray) -> np.ndarray:
        if signatures is not None:
            indices = indices[
                minhash.estimate(signatures[row], signatures[indices]) > least_estimate
            ]
        return (
            indices[minhash.are_linked(sets[row], [sets[idx] for idx in indices])]
            if len(indices)
            else indices
        )

    return find_matches
