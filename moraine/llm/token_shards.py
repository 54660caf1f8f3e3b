"""Sharded storage for a tokenised corpus, with one wavelet matrix per shard to support both training and search.

A corpus folder contains the shard files and ``index``, a Parquet table listing each ``file`` with its
``first_token``, ``n_tokens``, ``n_documents`` and ``n_bytes``. File names are unique per task attempt and only
indexed files are read, so partial output from a lost executor never becomes part of the corpus.

A shard file is the magic bytes ``WMX1`` followed by one checksummed Zstandard frame of these little-endian arrays::

    int64[3]    token count, document count and distinct token id count
    int64[]     document ids, then document lengths in tokens
    uint64[]    bit-planes, most significant first
    uint32[]    lookup table from code to token id
    bool[]      null mask for the document ids
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64
from tokenizers import Tokenizer

from moraine.llm.columns import slice_by_bytes, sanitize_text
from moraine.llm.token_encoding import TextEncoder
from moraine.llm.wavelet import BitPlane, WaveletMatrix
from moraine.operators.sizing import get_shuffle_partitions
from moraine.sources.folders import Location, scratch_folder, stage

MAGIC = b"WMX1"

_WRITE_RESULT_SCHEMA = "part long, tokens_before long, file string, n_tokens long, n_documents long, n_bytes long"


@dataclass(frozen=True)
class Shard:
    """The contents of one shard file: the concatenated tokens of complete documents."""

    doc_ids: pa.Array
    lengths: np.ndarray
    tokens: WaveletMatrix

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths

    def to_bytes(self) -> bytes:
        header = [len(self.tokens), len(self.lengths), len(self.tokens.symbols)]
        arrays = [
            np.concatenate([header, self.doc_ids.fill_null(0), self.lengths]).astype(
                "<i8"
            ),
            *(plane.words for plane in self.tokens.planes),
            self.tokens.symbols,
            np.asarray(self.doc_ids.is_null()),
        ]
        compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        return MAGIC + compressor.compress(
            b"".join(values.tobytes() for values in arrays)
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> Shard:
        if not content.startswith(MAGIC):
            raise ValueError("not a token shard")
        stream = pa.BufferReader(zstandard.decompress(content[len(MAGIC) :]))

        def read_array(dtype: str, count: int) -> np.ndarray:
            return np.frombuffer(
                stream.read_buffer(np.dtype(dtype).itemsize * count), dtype
            )

        n_tokens, n_documents, n_symbols = read_array("<i8", 3).tolist()
        doc_ids = read_array("<i8", n_documents)
        lengths = read_array("<i8", n_documents)
        n_words = BitPlane.words_for(n_tokens)
        planes = [
            BitPlane(read_array("<u8", n_words), n_tokens)
            for _ in range(WaveletMatrix.planes_for(n_symbols))
        ]
        matrix = WaveletMatrix(read_array("<u4", n_symbols), planes)
        return cls(
            pa.array(doc_ids, mask=read_array("?", n_documents)), lengths, matrix
        )


class TokenCorpus:
    """Reader for a corpus written by :func:`write_token_shards`. Positions are zero-based global token offsets."""

    def __init__(self, spark: SparkSession, folder: str):
        self._uri = _arrow_uri(spark, folder)
        self.index = spark.read.parquet(f"{folder}/index")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""

        def unpack_documents(shard: Shard, first_token: int) -> dict:
            offsets = pa.py_buffer(
                4 * np.r_[shard.starts, len(shard.tokens)].astype(np.int32)
            )
            buffers = [None, offsets, pa.py_buffer(shard.tokens.to_array())]
            ids = pa.Array.from_buffers(pa.binary(), len(shard.lengths), buffers)
            return {
                "doc_id": shard.doc_ids,
                "start": first_token + shard.starts,
                "n_tokens": shard.lengths,
                "ids": ids,
            }

        return self._map_shards(
            self.index,
            unpack_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the ``token_id`` at each ``position`` in ``[start, end)``, reading only the overlapping shards."""

        def read_range(shard: Shard, first_token: int) -> dict:
            positions = np.arange(
                max(start, first_token), min(end, first_token + len(shard.tokens))
            )
            return {
                "position": positions,
                "token_id": shard.tokens.access(positions - first_token).astype(
                    np.int64
                ),
            }

        pruned = self.index.filter(
            (col("first_token") < end) & (col("first_token") + col("n_tokens") > start)
        )
        return self._map_shards(pruned, read_range, "position long, token_id long")

    def count(self, token_ids: Iterable[int]) -> DataFrame:
        """Count the ``occurrences`` of each given ``token_id``. An empty corpus returns no rows."""
        query_ids = np.array(sorted(set(token_ids)), np.int64)

        def count_tokens(shard: Shard, _first_token: int) -> dict:
            return {
                "token_id": query_ids,
                "found": np.fromiter(map(shard.tokens.count, query_ids), np.int64),
            }

        shard_counts = self._map_shards(
            self.index, count_tokens, "token_id long, found long"
        )
        return shard_counts.groupBy("token_id").agg(F.sum("found").alias("occurrences"))

    def find(self, token_id: int) -> DataFrame:
        """Return every ``position`` of a token id, with its ``doc_id`` and ``offset`` within that document."""

        def find_occurrences(shard: Shard, first_token: int) -> dict:
            positions = shard.tokens.occurrences(token_id)
            starts = shard.starts
            doc_indices = np.searchsorted(starts, positions, side="right") - 1
            offsets = positions - starts[doc_indices]
            return {
                "position": first_token + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": offsets,
            }

        return self._map_shards(
            self.index, find_occurrences, "position long, doc_id long, offset long"
        )

    def _map_shards(
        self, index: DataFrame, shard_fn: Callable[[Shard, int], dict], schema: str
    ) -> DataFrame:
        uri = self._uri

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, folder = FileSystem.from_uri(uri)
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with fs.open_input_stream(f"{folder}/{entry['file']}") as stream:
                    shard = Shard.from_bytes(stream.read())
                yield pa.record_batch(shard_fn(shard, entry["first_token"]))

        return index.repartition(get_shuffle_partitions(index.sparkSession)).mapInArrow(
            process_partition, schema
        )


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    order: Sequence[Column | str] = ("doc_id",),
    shard_tokens: int = 2**23,
) -> TokenCorpus:
    """Tokenise each ``text`` without truncation, append ``end_id``, and write the documents in ascending ``order``.

    ``folder`` must not exist yet, and must be on a file system that the executors share and Arrow can write to.
    Documents are never split: a shard holds at most ``shard_tokens`` tokens, or a single oversized document. A null
    or empty text encodes to just ``end_id``. Nulls sort first, ties are broken by a hash of ``doc_id`` and ``text``,
    and duplicate rows are kept.
    """
    spark = documents.sparkSession
    if Location(spark, folder).exists():
        raise FileExistsError(f"{folder} exists already")
    tokenizer = Tokenizer.from_str(Location(spark, tokenizer_path).read_text())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    uri = _arrow_uri(spark, folder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_files(
            _pack_shards(
                _encode_documents(
                    batches, _get_cached_encoder(tokenizer_bc.value), end_id
                ),
                shard_tokens,
            ),
            uri,
        )

    sort_key = struct(*order, xxhash64("doc_id", "text")).alias("place")
    df = documents.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text"), sort_key
    )
    sorted_df = (
        df.repartitionByRange(get_shuffle_partitions(spark), "place")
        .sortWithinPartitions("place")
        .drop("place")
    )
    with scratch_folder(spark) as scratch:
        _build_shard_index(
            stage(sorted_df.mapInArrow(write_partition, _WRITE_RESULT_SCHEMA), scratch)
        ).write.parquet(f"{folder}/index")
    tokenizer_bc.unpersist()
    return TokenCorpus(spark, folder)


@lru_cache(maxsize=1)
def _get_cached_encoder(tokenizer: Tokenizer) -> TextEncoder:
    """Return the cached encoder for ``tokenizer``.

    A Python worker deserialises a broadcast only once, so all of its tasks share the encoder's word cache.
    """
    return TextEncoder(tokenizer)


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    ):
        token_ids, lengths = encoder.encode(chunk["text"])
        terminated_ids = np.insert(token_ids, np.cumsum(lengths), end_id)
        yield from zip(
            chunk["doc_id"].to_pylist(),
            np.split(terminated_ids, np.cumsum(lengths + 1)),
        )


def _pack_shards(
    documents: Iterable[tuple[int | None, np.ndarray]], shard_tokens: int
) -> Iterator[Shard]:
    def build_shard(buffer: list[tuple[int | None, np.ndarray]]) -> Shard:
        doc_ids, token_arrays = zip(*buffer)
        lengths = np.array([len(doc_tokens) for doc_tokens in token_arrays])
        return Shard(
            pa.array(doc_ids, pa.int64()),
            lengths,
            WaveletMatrix.of(np.concatenate(token_arrays)),
        )

    buffer, n_tokens = [], 0
    for doc_id, token_ids in documents:
        if buffer and n_tokens + len(token_ids) > shard_tokens:
            yield build_shard(buffer)
            buffer, n_tokens = [], 0
        buffer.append((doc_id, token_ids))
        n_tokens += len(token_ids)
    if buffer:
        yield build_shard(buffer)


def _write_files(shards: Iterable[Shard], uri: str) -> Iterator[pa.RecordBatch]:
    context, token_offset = TaskContext.get(), 0
    fs, folder = FileSystem.from_uri(uri)
    fs.create_dir(folder)
    for shard_id, shard in enumerate(shards):
        name = (
            f"{context.partitionId():07d}-{shard_id:05d}-{context.taskAttemptId()}.wmx"
        )
        content = shard.to_bytes()
        with fs.open_output_stream(f"{folder}/{name}") as stream:
            stream.write(content)
        location = {
            "part": context.partitionId(),
            "tokens_before": token_offset,
            "file": name,
        }
        stats = {
            "n_tokens": len(shard.tokens),
            "n_documents": len(shard.lengths),
            "n_bytes": len(content),
        }
        yield pa.RecordBatch.from_pylist([location | stats])
        token_offset += len(shard.tokens)


def _build_shard_index(write_results: DataFrame) -> DataFrame:
    """Convert partition-local token offsets to global offsets using a running total of tokens per partition."""
    totals = write_results.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    offsets = totals.select(
        "part",
        (F.sum("total").over(Window.orderBy("part")) - col("total")).alias("start"),
    )
    return write_results.join(offsets, "part").selectExpr(
        "file",
        "start + tokens_before AS first_token",
        "n_tokens",
        "n_documents",
        "n_bytes",
    )


def _arrow_uri(spark: SparkSession, folder: str) -> str:
    return quote(re.sub("^s3[an]:", "s3:", Location(spark, folder).uri()), safe=":/@")
