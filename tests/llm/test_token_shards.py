import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings, strategies
from tokenizers import AddedToken, Tokenizer

from moraine.llm import jobs
from moraine.llm.tables import TOKENIZER_FILE, tokenizer_path
from moraine.llm.token_encoding import CACHE_SLOTS, TextEncoder
from moraine.llm.token_shards import Shard, write_token_shards
from moraine.llm.wavelet import WaveletMatrix
from tests.llm.support import documents, edge_case_texts, generate_prose


def load_tokenizer(file_name: str = TOKENIZER_FILE) -> Tokenizer:
    return Tokenizer.from_file(
        tokenizer_path().removeprefix("file:").replace(TOKENIZER_FILE, file_name)
    )


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=60)
@given(
    size=strategies.integers(1, 1100) | strategies.sampled_from([64, 256]),
    alphabet=strategies.sampled_from([1, 2, 5, 256, 70_000]),
)
def test_wavelet_matrix_queries_match_numpy(size, alphabet):
    ids = np.random.default_rng(size).integers(alphabet, size=size).astype(np.uint32)
    shard_bytes = Shard(
        pa.array([7]), np.array([size]), WaveletMatrix.of(ids)
    ).to_bytes()
    matrix = Shard.from_bytes(shard_bytes).tokens
    assert (
        matrix.to_array().tolist()
        == matrix.access(np.arange(size)).tolist()
        == ids.tolist()
    )
    for token_id in (ids[0], ids[-1], alphabet):
        assert (
            matrix.occurrences(token_id).tolist()
            == np.flatnonzero(ids == token_id).tolist()
        )
        assert matrix.count(token_id) == np.sum(ids == token_id)
        assert matrix.count(token_id, size // 3, size // 2) == np.sum(
            ids[size // 3 : size // 2] == token_id
        )


def test_long_skewed_sequence_round_trips():
    ids = (np.random.default_rng(0).zipf(1.2, 100_003) % 50_000).astype(np.uint32)
    matrix = WaveletMatrix.of(ids)
    assert (
        matrix.to_array().tolist()
        == matrix.access(np.arange(len(ids))).tolist()
        == ids.tolist()
    )


def test_rejects_corrupted_shard():
    shard_bytes = Shard(
        pa.array([7]), np.array([3]), WaveletMatrix.of(np.array([5, 6, 2]))
    ).to_bytes()
    with pytest.raises(ValueError):
        Shard.from_bytes(shard_bytes[1:])
    with pytest.raises(zstandard.ZstdError):
        # Flip a bit in the last byte to simulate corruption.
        Shard.from_bytes(shard_bytes[:-1] + bytes([shard_bytes[-1] ^ 1]))


def assert_matches_reference_encoding(
    encoder: TextEncoder, tokenizer: Tokenizer, texts: list[str]
) -> None:
    ids, lengths = encoder.encode(pa.array(texts))
    actual = [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(lengths)[:-1])
    ]
    assert actual == [reference_token_ids(tokenizer, text) for text in texts]


@pytest.mark.parametrize("slots", [7, CACHE_SLOTS])
@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name, slots):
    tokenizer = load_tokenizer(name)
    rng = random.Random(0)
    encoder = TextEncoder(tokenizer, slots)
    fragments = [
        *"  \n\n\t\r\x1c\x85    　'a1.àé…中😀\x00",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(1500)
        ]
        assert_matches_reference_encoding(encoder, tokenizer, texts)


def test_cache_distinguishes_colliding_words_with_common_prefix():
    tokenizer = load_tokenizer()
    encoder = TextEncoder(tokenizer, slots=1)
    for text in [
        "",
        " a",
        " a",
        " a\x00",
        " a",
        "\n",
        *(" " + "a" * size for size in range(20, 28)),
        "a" * 257,
        "a",
    ]:
        assert_matches_reference_encoding(encoder, tokenizer, [text])


@pytest.mark.parametrize(
    "added",
    [AddedToken("<mark>"), AddedToken("<mark>", lstrip=True), AddedToken("«mark»")],
)
def test_preserves_added_token_positions_with_many_cache_misses(added):
    tokenizer = load_tokenizer()
    texts = [
        f"{generate_prose(400, seed)} {added.content} a{added.content}b"
        for seed in range(3)
    ]
    tokenizer.add_tokens([added])
    assert_matches_reference_encoding(TextEncoder(tokenizer), tokenizer, texts)


def test_edge_case_documents_round_trip_and_are_searchable(spark, tmp_path):
    tokenizer = load_tokenizer()
    texts = [*edge_case_texts(), *(generate_prose(30, seed) for seed in range(20))]
    doc_ids = [None, -5, 0, 1, 2, 2, *range(3, len(texts) - 3)]
    input_df = documents(spark, texts[::-1], doc_id=doc_ids[::-1])
    corpus = write_token_shards(
        input_df, f"{tmp_path}/a b", tokenizer_path(), end_id=2, shard_tokens=300
    )
    expected = [[*reference_token_ids(tokenizer, text), 2] for text in texts]
    token_stream = np.concatenate(expected)

    rows = corpus.documents().orderBy("start").collect()
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ] == list(zip(doc_ids, expected))
    assert [row.start for row in rows] == [0, *accumulate(map(len, expected[:-1]))]
    assert all(
        shard.n_tokens <= 300 or shard.n_documents == 1
        for shard in corpus.index.collect()
    )
    tail = range(len(token_stream) - 700, len(token_stream))
    assert sorted(corpus.tokens_between(tail.start, tail.stop + 9).collect()) == [
        (offset, token_stream[offset]) for offset in tail
    ]
    assert dict(corpus.count([13, 50_000]).collect()) == {
        13: np.sum(token_stream == 13),
        50_000: 0,
    }
    eos_positions = [
        (row.start + row.n_tokens - 1, row.doc_id, row.n_tokens - 1) for row in rows
    ]
    assert sorted(corpus.find(2).collect()) == eos_positions
    with pytest.raises(FileExistsError):
        write_token_shards(input_df, f"{tmp_path}/a b", tokenizer_path(), end_id=2)


def test_report_matches_reference_encoding(spark, sample_dir):
    tokenizer = load_tokenizer()
    start = 0
    expected = []
    for row in (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array([*reference_token_ids(tokenizer, row["text"]), 2], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(jobs.token_shard_report(spark, sample_dir).collect()) == expected


def test_empty_table(spark, output_dir):
    assert (
        write_token_shards(documents(spark, []), output_dir, tokenizer_path(), end_id=2)
        .documents()
        .collect()
        == []
    )
