import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postwright.llm import queries
from postwright.llm.packing import (
    SequenceLimits,
    Segment,
    assemble_sequences,
    repack_to_powers_of_two,
    pack_by_dot_product,
    pack_pieces,
    tokenize_pieces,
    reduce_padding,
)
from postwright.llm.tokens import TOKEN_ID_DTYPE, Encoder, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_document_rows,
    make_edge_case_documents,
    prose,
    read_rows,
)

FRAGMENTS = [
    *"aZÉßİΣ'.,!? \n\t\x0b\x1c\x85\xa0́1😀中",
    "'s",
    "the",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[queries.TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def sequence_lengths(pieces) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    return list(token_counts.values())


def expected_pieces(rows, ids_of) -> Counter:
    pieces = Counter()
    for row in rows:
        ids = np.array([*ids_of(row.get("text")), 1], TOKEN_ID_DTYPE)
        for start in range(0, len(ids), 2048):
            chunk = ids[start : start + 2048]
            pieces[
                row.get("doc_id"), start, len(chunk), zlib.crc32(chunk), len(ids)
            ] += 1
    return pieces


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    encoded = [
        np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
        for ids in encoder.encode(pa.array(texts))
    ]
    assert encoded == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_dot_product_heuristic_pairs_complementary_items():
    demands = np.array([[8, 2], [2, 8], [8, 2], [2, 8], [1, 1]]).T
    assert list(pack_by_dot_product(demands, np.array([10, 10]))) == [
        [0, 1],
        [2, 3],
        [4],
    ]
    with pytest.raises(ValueError, match="exceeds"):
        list(pack_by_dot_product(demands, np.array([7, 10])))


def test_packing_matches_naive_greedy_reference(spark):
    rng, limits = random.Random(2), (64, 4, 32)
    sizes = rng.choices(range(1, 60), k=200)
    pending = {
        n: (size, 1, rng.randint(0, min(size, 32))) for n, size in enumerate(sizes)
    }
    rows = [
        (n, 0, length, loss_tokens) for n, (length, _, loss_tokens) in pending.items()
    ]
    expected, sequence_id, remaining = [], 0, limits
    while pending:
        candidates = [
            n
            for n, demands in pending.items()
            if all(demand <= capacity for demand, capacity in zip(demands, remaining))
        ]
        if not candidates:
            sequence_id, remaining = sequence_id + 1, limits
            continue
        best = max(
            candidates,
            key=lambda n: np.divide(pending[n], limits) @ np.divide(remaining, limits),
        )
        expected.append((sequence_id, 64 - remaining[0], best))
        remaining = [
            capacity - demand for demand, capacity in zip(pending.pop(best), remaining)
        ]
    pieces_df = spark.createDataFrame(
        rows, "doc_id bigint, start bigint, length bigint, loss_tokens bigint"
    )
    packed_df = pack_pieces(pieces_df, SequenceLimits(*limits), max_padding=None)
    assert (
        sorted(packed_df.select("sequence_id", "offset", "doc_id").collect())
        == expected
    )


def test_short_texts_need_minimal_padding_despite_segment_limit(spark, ids_of):
    texts = [prose(n, 2 + n % 7) for n in range(6000)]
    pieces = queries.plan_packing(
        make_documents(spark, make_document_rows(*texts))
    ).collect()
    lengths = sequence_lengths(pieces)
    ids = [np.array([*ids_of(text), 1], TOKEN_ID_DTYPE) for text in texts]
    assert (
        sum(lengths)
        == sum(map(len, ids))
        > 0.98 * sum(n if n.bit_count() == 1 else 2048 for n in lengths)
    )
    assert (
        max(Counter(piece.sequence_id for piece in pieces).values()) == 128
        and len(lengths) < 100
    )
    assert all(
        row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start : row.start + row.length])
        for row in pieces
    )


def test_instruction_examples_respect_all_limits_and_round_trip(spark, ids_of):
    # Synthetic prompts and answers.
    rng = random.Random(1)
    limits = SequenceLimits(tokens=100, segments=4, loss_tokens=30)
    rows = [
        (n, prose(n, rng.choice((0, 1, 9, 60))), prose(-n, rng.choice((0, 1, 4, 20))))
        for n in range(150)
    ]
    examples_df = spark.createDataFrame(
        rows, "doc_id bigint, question string, text string"
    )
    pieces_df = tokenize_pieces(
        examples_df, get_tokenizer_path(queries.TOKENIZER), 1, limits, prompt="question"
    )
    tokens_by_doc = defaultdict(list)
    for sequence in assemble_sequences(
        pack_pieces(pieces_df, limits, pool_size=64), limits, pad_id=7
    ).collect():
        ids = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist()
        assert len(ids) == (
            sequence.tokens if sequence.tokens.bit_count() == 1 else 100
        )
        assert set(ids[sequence.tokens :]) <= {7} and sequence.tokens <= 100
        assert (
            len(sequence.segments) <= 4
            and sum(segment.loss_tokens for segment in sequence.segments) <= 30
        )
        for offset, length, loss_tokens, doc_id, start in sequence.segments:
            tokens_by_doc[doc_id] += [
                (start + i, ids[offset + i], i >= length - loss_tokens)
                for i in range(length)
            ]
    for doc_id, question, answer in rows:
        expected_tokens = [(token, False) for token in ids_of(question)] + [
            (token, True) for token in [*ids_of(answer), 1]
        ]
        assert sorted(tokens_by_doc[doc_id]) == [
            (i, *token) for i, token in enumerate(expected_tokens)
        ]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 8), st.integers(1, 12)), max_size=30),
    st.integers(1, 5),
)
def test_padding_reduction_preserves_tokens_and_respects_limits(examples, max_segments):
    def flatten_tokens(sequences) -> list[tuple]:
        segments = (segment for sequence in sequences for segment in sequence)
        return sorted(
            (piece, start + i, i >= length - loss_tokens)
            for piece, start, length, loss_tokens in segments
            for i in range(length)
        )

    unpacked = [
        [Segment(piece, 0, prompt_len + answer_len, answer_len)]
        for piece, (prompt_len, answer_len) in enumerate(examples)
    ]
    compacted = reduce_padding(unpacked, SequenceLimits(20, max_segments, 12), 0)
    assert flatten_tokens(compacted) == flatten_tokens(unpacked) and (
        compacted == unpacked or len(compacted) < len(unpacked)
    )
    repacked = repack_to_powers_of_two(
        compacted, SequenceLimits(20, max_segments, 12), 0
    )
    assert flatten_tokens(repacked) == flatten_tokens(unpacked)
    assert repacked == compacted or {
        sum(segment.length for segment in sequence) for sequence in repacked
    } <= {1, 2, 4, 8, 16, 20}
    for sequence in compacted + repacked:
        _, _, lengths, loss_token_counts = zip(*sequence)
        assert (
            min(lengths) > 0
            and sum(lengths) <= 20
            and len(sequence) <= max_segments
            and sum(loss_token_counts) <= 12
        )


def test_splits_documents_just_over_half_sequence_length_to_reduce_padding(
    spark, ids_of
):
    rows = make_document_rows(*(prose(seed, 480) for seed in range(100)))
    rows += [
        rows[0],
        rows[0],
        {"doc_id": 0, "text": prose(100, 440)},
        {"text": prose(101, 450)},
    ]
    encoded = [
        (row.get("doc_id"), np.array([*ids_of(row["text"]), 1], TOKEN_ID_DTYPE))
        for row in rows
    ]
    assert all(1024 < len(ids) < 1300 for _, ids in encoded[:100])

    pieces = queries.plan_packing(make_documents(spark, rows)).collect()
    lengths = sequence_lengths(pieces)
    ids_by_doc_and_length = {(doc_id, len(ids)): ids for doc_id, ids in encoded}
    assert max(lengths) <= 2048 and sum(lengths) >= 0.98 * 2048 * len(lengths)
    unpacked_tokens = Counter(
        (doc_id, len(ids), i) for doc_id, ids in encoded for i in range(len(ids))
    )
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert checksum == zlib.crc32(
            ids_by_doc_and_length[doc_id, doc_tokens][start : start + length]
        )
        unpacked_tokens.subtract(
            (doc_id, doc_tokens, i) for i in range(start, start + length)
        )
    assert not any(unpacked_tokens.values())


@pytest.mark.parametrize(("max_padding", "lengths"), [(None, [6] * 5), (0, [10] * 3)])
def test_max_padding_controls_splitting_of_examples_and_token_ids(
    spark, ids_of, max_padding, lengths
):
    pieces_df = tokenize_pieces(
        make_documents(spark, make_document_rows(*["a b c d e"] * 5)),
        get_tokenizer_path(queries.TOKENIZER),
        1,
    )
    packed_rows = pack_pieces(
        pieces_df, SequenceLimits(tokens=10), max_padding=max_padding
    ).collect()
    ids = [*ids_of("a b c d e"), 1]
    assert sequence_lengths(packed_rows) == lengths
    assert all(
        np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist()
        == ids[row.start : row.start + row.length]
        for row in packed_rows
    )


def test_handles_edge_case_rows_and_empty_input(spark, ids_of):
    pieces = queries.plan_packing(
        make_edge_case_documents(spark, "length", "ids", "prompt")
    ).collect()
    assert Counter(piece[:5] for piece in pieces) == expected_pieces(
        EDGE_CASE_ROWS, ids_of
    )
    assert max(sequence_lengths(pieces)) == 2048
    assert queries.plan_packing(make_documents(spark, [])).isEmpty()


def test_packs_pool_of_duplicate_rows_across_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    pieces_df = tokenize_pieces(
        make_documents(spark, make_document_rows("a") * 40),
        get_tokenizer_path(queries.TOKENIZER),
        1,
    )
    packed_df = pack_pieces(
        pieces_df.withColumns({name: F.lit("mine") for name in ("offset", "a.b c")}),
        SequenceLimits(tokens=10),
    )
    assert (
        sequence_lengths(packed_df.collect()) == [10] * 8
        and packed_df.first()["a.b c"] == "mine"
    )


def test_query_packs_sample_data_with_minimal_padding(spark, sample_tables, ids_of):
    pieces = queries.packed_pieces(spark, sample_tables).collect()
    assert Counter(piece[:5] for piece in pieces) == expected_pieces(
        read_rows(sample_tables).values(), ids_of
    )
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 2048 and sum(lengths) > 0.99 * 2048 * len(lengths)
