"""Test encoders, token records and sequence packing against the tokenizers library."""

import tracemalloc
from collections import Counter, defaultdict
from functools import cache
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_edge_case_rows,
)
from viewmill.llm import bpe, records, tokens
from viewmill.llm.packing import SequenceLimits, pack_conversations, pack_documents
from viewmill.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from viewmill.llm.tokens import (
    TOKEN_ID_DTYPE,
    ChunkCache,
    TextEncoder,
    get_tokenizer_path,
)

FRAGMENTS = [
    *"ab.!'1<Σß \n\t  ́\x85\x1c",
    "  ",
    "'s",
    "the",
    "aaa",
    "</w>",
    "<|endoftext|>",
    "😀",
]


@cache
def library(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_ids(text, name=BYTE_TOKENIZER):
    return library(name).encode(text or "", add_special_tokens=False).ids


def unpacked(ids):
    return np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()


@pytest.fixture
def tricky_texts(random):
    fuzzed_texts = [
        "".join(random.choices(FRAGMENTS, k=random.randrange(25))) for _ in range(3000)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *fuzzed_texts,
        prose(random, 20_000),
        *(char * size for char in "a!.o" for size in range(1, 40)),
    ]


def test_per_word_encoding_matches_full_text_encoding(tricky_texts):
    ids, offsets = TextEncoder(library(BYTE_TOKENIZER).to_str()).encode(
        pa.array(tricky_texts), 0
    )
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(text) + [0] for text in tricky_texts
    ]


def test_words_between_punctuation_are_not_pretokenized_twice(random):
    text = "\n".join(prose(random, 200) for _ in range(10))
    encoder = TextEncoder(library(BYTE_TOKENIZER).to_str())
    encoder._tokenizer = tokenizer_spy = Mock(wraps=encoder._tokenizer)
    assert encoder.encode(pa.array([text]), 0)[0].tolist() == reference_token_ids(
        text
    ) + [0]
    tokenized_chunks = {
        chunk
        for call in tokenizer_spy.encode_batch_fast.call_args_list
        for chunk in call.args[0]
    }
    assert tokenized_chunks <= {",", ".", "\n", ",\n", ".\n"}


@pytest.mark.parametrize("added", [[], ["<a.b>", "!\nb"]])
def test_unicode_words_and_added_tokens_with_punctuation_match_reference(random, added):
    tokenizer = Tokenizer.from_str(library(BYTE_TOKENIZER).to_str())
    tokenizer.add_tokens(added)
    texts = [
        "".join(random.choices([*FRAGMENTS, *",:;?é×÷", *added], k=20))
        for _ in range(1000)
    ]
    if not added:
        texts.append(
            " ".join(f"a{c}s" for c in map(chr, range(1 << 16)) if c.isprintable())
        )
    ids, offsets = TextEncoder(tokenizer.to_str()).encode(pa.array(texts), 0)
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [0] for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_speculative_encoding_is_exact_and_merges_only_mispredicted_words(
    tricky_texts, monkeypatch
):
    codec = bpe.BpeCodec(library(WORD_TOKENIZER).to_str())
    merge_results = {}
    original_merge = codec.merges.merge
    monkeypatch.setattr(
        codec.merges,
        "merge",
        lambda word: merge_results.setdefault(word, original_merge(word)),
    )
    encoded = codec.encode(pa.array(tricky_texts)).to_pylist()
    assert list(map(unpacked, encoded)) == [
        reference_token_ids(text, WORD_TOKENIZER) for text in tricky_texts
    ]
    assert merge_results and all(
        codec.merges.propose(word) != tokens for word, tokens in merge_results.items()
    )


def test_encoding_and_decoding_match_reference(spark, random):
    rows = with_edge_case_rows([prose(random, 30) + "<|endoftext|>" for _ in range(5)])
    path = get_tokenizer_path(WORD_TOKENIZER)
    result = bpe.decode_ids(
        bpe.encode_texts(create_documents_df(spark, rows), path), path
    ).collect()
    encoded = [
        (doc_id, reference_token_ids(text, WORD_TOKENIZER)) for doc_id, text in rows
    ]
    expected = Counter(
        (doc_id, len(ids), library(WORD_TOKENIZER).decode(ids, False))
        for doc_id, ids in encoded
    )
    assert (
        Counter((row.doc_id, row.n_tokens, row.decoded) for row in result) == expected
    )


def test_encodes_and_decodes_texts_spanning_multiple_slices(spark, random):
    rows = list(enumerate(prose(random, size) for size in (9, 200_000, 0, 900)))
    path = get_tokenizer_path(WORD_TOKENIZER)
    result = (
        bpe.decode_ids(
            bpe.encode_texts(create_documents_df(spark, rows).coalesce(1), path), path
        )
        .sort("doc_id")
        .collect()
    )
    expected = [reference_token_ids(text, WORD_TOKENIZER) for _, text in rows]
    assert [unpacked(row.ids) for row in result] == expected
    assert [row.decoded for row in result] == library(WORD_TOKENIZER).decode_batch(
        expected, False
    )


@pytest.mark.parametrize(
    ("stem", "count"), [("word", 400_000), ("語" * 34, 100_000)], ids=["short", "wide"]
)
def test_chunk_cache_memory_is_bounded(stem, count):
    chunk_cache = ChunkCache(
        lambda chunks: [
            bytes(TOKEN_ID_DTYPE.itemsize * len(chunk.encode())) for chunk in chunks
        ]
    )
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for start in range(0, count, 20_000):
            chunk_cache.encode(
                pa.array([f"{stem}{start + i}" for i in range(20_000)]),
                np.array([0, 20_000]),
            )
            assert (
                tracemalloc.get_traced_memory()[0]
                + pa.total_allocated_bytes()
                - baseline_bytes
                < 32 << 20
            )
    finally:
        tracemalloc.stop()


def test_cache_eviction_retains_frequent_chunks(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 2000)
    mock_encode = Mock(
        side_effect=lambda chunks: [chunk.encode("utf-32-le") for chunk in chunks]
    )
    chunk_cache = ChunkCache(mock_encode)
    for i in [*range(200), 0]:
        ids, _ = chunk_cache.encode(pa.array([f"rare{i}", "the"]), np.array([0, 2]))
        assert "".join(map(chr, ids)) == f"rare{i}the"
    encode_counts = Counter(
        chunk for call in mock_encode.call_args_list for chunk in call.args[0]
    )
    assert (encode_counts["the"], encode_counts["rare0"]) == (1, 2)


@pytest.mark.parametrize("hash_of", [hash, len])
def test_ids_are_exact_under_cache_eviction_and_hash_collisions(
    tricky_texts, monkeypatch, hash_of
):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 20_000)
    monkeypatch.setattr(tokens, "hash", hash_of, raising=False)
    codec = bpe.BpeCodec(library(WORD_TOKENIZER).to_str())
    texts = pa.array(tricky_texts)
    encoded = pa.concat_arrays(
        [codec.encode(texts.slice(start, 50)) for start in range(0, len(texts), 50)]
    )
    assert list(map(unpacked, encoded.to_pylist())) == [
        reference_token_ids(text, WORD_TOKENIZER) for text in tricky_texts
    ]


def test_records_round_trip_in_sorted_or_shuffled_order(spark, random, tmp_path):
    rows = with_edge_case_rows(
        [prose(random, random.randrange(300)) for _ in range(40)]
    )
    path = str(tmp_path)
    records.write_records(
        create_documents_df(spark, rows),
        path,
        get_tokenizer_path(BYTE_TOKENIZER),
        task_bytes=10_000,
    )
    actual = records.read_records(spark, path).collect()
    assert Counter((row.doc_id, *unpacked(row.ids)) for row in actual) == Counter(
        (i, *reference_token_ids(t), 0) for i, t in rows
    )
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in rows[:-1]),
    ]
    assert [row.start for row in actual] == np.cumsum(
        [0, *(row.n_tokens for row in actual[:-1])]
    ).tolist()
    shuffled = records.read_records(spark, path, shuffle_seed=1).collect()
    assert shuffled != actual == sorted(shuffled, key=lambda row: row.start)
    with pytest.raises(FileExistsError):
        records.write_records(
            create_documents_df(spark, rows), path, get_tokenizer_path(BYTE_TOKENIZER)
        )


def test_detects_record_corruption_at_any_byte():
    record = records.serialize_record(7, np.array([1, 70_000, 0], TOKEN_ID_DTYPE))
    assert records.deserialize_record(record)[1].tolist() == [1, 70_000, 0]
    for offset in range(len(record)):
        # Deliberately corrupt the record by truncating it or flipping a bit.
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
        ):
            with pytest.raises(ValueError):
                records.deserialize_record(corrupted)


def validate_sequences(segments, limits):
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sum(
            previous.length for previous in sequences[segment.sequence_id]
        )
        sequences[segment.sequence_id].append(segment)
    for sequence in sequences.values():
        assert (
            len(sequence) <= limits.segments
            and sum(segment.length for segment in sequence) <= limits.tokens
        )
        assert sum(sum(segment.loss_mask) for segment in sequence) <= limits.loss_tokens
    return sequences


def test_every_token_is_packed_once_with_little_padding(spark, random):
    rows = with_edge_case_rows(
        [prose(random, random.randrange(900)) for _ in range(200)]
    )
    limits = SequenceLimits(max_gap=8)
    segments = pack_documents(
        create_documents_df(spark, rows),
        get_tokenizer_path(BYTE_TOKENIZER),
        limits,
        pool_pieces=500,
    ).collect()
    packed = Counter(
        (segment.doc_id, *indexed_token)
        for segment in segments
        for indexed_token in enumerate(unpacked(segment.ids), segment.start)
    )
    assert packed == Counter(
        (doc_id, *indexed_token)
        for doc_id, text in rows
        for indexed_token in enumerate(reference_token_ids(text) + [0])
    )
    assert packed.total() > 0.98 * limits.tokens * len(
        validate_sequences(segments, limits)
    )


@pytest.mark.parametrize("max_gap", [None, 0])
def test_conversation_packing_respects_token_segment_and_loss_limits(
    spark, random, max_gap
):
    # The chat turns are synthetic test data.
    roles = ("user", "assistant", None)
    limits = SequenceLimits(tokens=128, segments=3, loss_tokens=48, max_gap=max_gap)
    turns = [
        (conv_id, turn, roles[turn], prose(random, random.randrange(22)))
        for conv_id in range(60)
        for turn in range(3)
    ]
    turns.append((None, None, None, None))
    turns_df = spark.createDataFrame(
        turns[::-1], "conv_id long, turn long, role string, text string"
    )
    segments = pack_conversations(
        turns_df, get_tokenizer_path(BYTE_TOKENIZER), limits
    ).collect()
    validate_sequences(segments, limits)
    expected = defaultdict(list)
    actual = defaultdict(list)
    for conv_id, _, role, text in turns:
        expected[conv_id] += [
            (token, role == "assistant") for token in reference_token_ids(text) + [0]
        ]
    for segment in sorted(segments, key=lambda segment: segment.start):
        actual[segment.conv_id] += zip(unpacked(segment.ids), segment.loss_mask)
    assert actual == expected
