import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tagshelf.llm.packing import (
    TOKEN_ID_DTYPE,
    BestFitPacker,
    assemble_sequences,
    pack_documents,
)
from tagshelf.llm.queries import (
    TRAINING_VOCABULARY,
    packed_pieces,
    resolve_vocabulary_path,
)
from tagshelf.llm.tokenization import IdEncoder
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text
from tests.support import in_order, collect_sorted_rows


@pytest.fixture
def vocabulary():
    return resolve_vocabulary_path(TRAINING_VOCABULARY)


def expected_pieces(rows, vocabulary, window):
    tokenizer = Tokenizer.from_file(vocabulary)
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
            TOKEN_ID_DTYPE,
        )
        for start in range(0, len(token_ids), window):
            yield doc_id, start, len(token_ids[start:][:window]), token_ids[start:][
                :window
            ].tobytes(), len(token_ids)


@pytest.mark.parametrize("window", [1, 7, 64, 100])
def test_packer_selects_best_fit_window(window):
    rng, packer, free_space = random.Random(window), BestFitPacker(window), []
    for length in rng.choices(range(1, window + 1), k=600):
        best_fit = min(
            (space for space in free_space if space >= length), default=window
        )
        window_index, offset = packer.place(length)
        free_space += [window] * (window_index + 1 - len(free_space))
        assert free_space[window_index] == best_fit == window - offset
        free_space[window_index] -= length


@pytest.mark.parametrize("name", [TRAINING_VOCABULARY, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(name))
    rng = random.Random(9)
    encoder = IdEncoder(tokenizer.to_str(), memo_bytes=20_000)
    fragments = [
        *" \t\n\v\f\r\x00\x1c\x85\xa0 ́ΣİJ̌😀.1",
        "'s",
        "the",
        "<|endoftext|>",
        "  ",
    ]
    for _ in range(30):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(20)
        ]
        token_ids, offsets = encoder.encode(pa.array(["skipped", *texts]).slice(1))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(token_ids, offsets[1:-1])
        ] == expected


def test_packs_each_token_once_into_contiguous_sequences(spark, vocabulary):
    rows = [(n, generate_text(n, n % 70)) for n in range(300)] + [
        (400, "a " * 63),
        (401, "a " * 64),
        (402, generate_text(0, 60_000)),
    ]
    rows += [(403, "the same row")] * 400 + EDGE_CASE_DOCUMENTS
    pieces_df = pack_documents(
        make_documents_df(spark, rows), vocabulary, 2, window=64, shard_bytes=100_000
    )
    actual = collect_sorted_rows(pieces_df)
    assert [row[:5] for row in actual] == in_order(
        expected_pieces(rows, vocabulary, 64)
    )
    assert actual == collect_sorted_rows(
        pack_documents(
            make_documents_df(spark, rows), vocabulary, 2, 64, shard_bytes=100_000
        )
    )

    sequences = defaultdict(bytes)
    for sequence_id, offset, token_ids in sorted(
        (row[5], row[6], row[3]) for row in actual
    ):
        assert len(sequences[sequence_id]) == 4 * offset
        sequences[sequence_id] += token_ids
    assert max(map(len, sequences.values())) == 4 * 64
    assert sum(map(len, sequences.values())) > 0.99 * 4 * 64 * len(sequences)
    assert max(Counter(row[5] >> 32 for row in actual if row[0] == 403).values()) < 200

    for sequence_id, n_tokens, lengths, token_ids in collect_sorted_rows(
        assemble_sequences(pieces_df, pad_id=7, window=64)
    ):
        padding = 0 if n_tokens.bit_count() == 1 else 64 - n_tokens
        assert (
            sum(lengths) == n_tokens
            and token_ids == sequences[sequence_id] + b"\7\0\0\0" * padding
        )


def test_packs_pieces_using_best_fit_decreasing(spark, vocabulary):
    rows = [(n_tokens, "a " * (n_tokens - 1)) for n_tokens in (1, 2, 4, 5, 7)]
    pieces_df = pack_documents(make_documents_df(spark, rows), vocabulary, 2, window=10)
    assert collect_sorted_rows(pieces_df, "doc_id", "sequence_id", "offset")[1:] == [
        (2, 0, 7),
        (4, 1, 5),
        (5, 1, 0),
        (7, 0, 0),
    ]


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert assemble_sequences(
        pack_documents(make_documents_df(spark, []), vocabulary, 2), 0
    ).isEmpty()


def test_query_packs_sample_data_with_little_padding(spark, sample_data, vocabulary):
    table = pq.read_table(sample_data / "sf0.001/documents.parquet")
    rows = zip(table["doc_id"].to_pylist(), table["text"].to_pylist())
    expected = [
        (*row[:3], zlib.crc32(row[3]), row[4])
        for row in expected_pieces(rows, vocabulary, 4096)
    ]
    actual = collect_sorted_rows(packed_pieces(spark, sample_data / "sf0.001"))
    assert [row[:5] for row in actual] == sorted(expected)
    assert len({row[5] for row in actual}) <= sum(row[2] for row in actual) // 4096 + 2
