"""Batch tokenization with pretrained vocabularies. Encoders are built once and cached per worker process."""

import base64
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tagshelf.llm.arrays import (
    is_utf8_char_start,
    lengths_to_offsets,
    hash_spans,
    unpack_binary,
)

# Pre-tokenization pattern for GPT-2's byte-level BPE. Trailing whitespace is matched without backtracking.
BYTE_BPE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""

# BYTE_BPE_PATTERN splits before the last character of a whitespace run, but overflows the regex stack on very long
# runs, so those are pre-split at the same position.
_LONG_WHITESPACE_END_PATTERN = regex.compile(
    r"(?=\p{White_Space}\P{White_Space})(?<=\p{White_Space}{1000})"
)
_MAX_ENCODE_CHARS = 500_000

_MAX_VOCABULARY_BYTES = 64 << 20
_MAX_CACHE_BYTES = 80 << 20
_TEXTS_PER_CALL = 2_000
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# A tokenizer is treated as whitespace-insensitive if encoding this text whole and word by word gives the same IDs.
_WHITESPACE_PROBE_TEXT = " It's  a\ttest,\nof 12 34 (white) space .\r\n\v\fnew york ́e "


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a vocabulary file, so the file only needs to exist on the driver."""
    if Path(path).stat().st_size > _MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary")
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class SpanEncoder:
    """Byte-level BPE encoder, built from a tiktoken rank file, that reports each token's character span."""

    def __init__(self, rank_file: str):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(str.split, rank_file.splitlines())
        }
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        data, offsets = unpack_binary(pa.array(ranks.keys(), pa.binary()))
        is_char_start = np.append(is_utf8_char_start(data), True)
        ids = list(ranks.values())
        self._chars_begun, self._starts_inside = np.zeros((2, max(ids) + 1), np.int32)
        self._chars_begun[ids] = np.diff(lengths_to_offsets(is_char_start)[offsets])
        self._starts_inside[ids] = ~is_char_start[offsets[:-1]]

    def spans(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token start offsets, token end offsets, and the token count of each text.

        Offsets are in code points of the concatenated texts. If a multi-byte character is split across tokens, it
        is included in the span of each of them.
        """
        ids_per_text = [self._encode(text) for text in texts]
        ids = np.concatenate(ids_per_text)
        char_offsets = lengths_to_offsets(self._chars_begun[ids])
        return (
            char_offsets[:-1] - self._starts_inside[ids],
            char_offsets[1:],
            np.array([len(text_ids) for text_ids in ids_per_text]),
        )

    def _encode(self, text: str) -> np.ndarray:
        chunks = (
            _LONG_WHITESPACE_END_PATTERN.split(text)
            if len(text) > _MAX_ENCODE_CHARS
            else [text]
        )
        return np.concatenate(
            [
                self._encoding.encode_to_numpy(chunk, disallowed_special=())
                for chunk in chunks
            ]
        )


class IdEncoder:
    """Encode full texts to token IDs using a ``tokenizers`` JSON definition, without adding special tokens.

    If the tokenizer splits on whitespace and discards it, a text's IDs are the concatenated IDs of its words. In that
    case each distinct word is encoded once and cached, which is many times faster.
    """

    def __init__(
        self,
        tokenizer_json: str,
        special_as_text: bool = False,
        memo_bytes: int = _MAX_CACHE_BYTES,
    ):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        full_text_ids, per_word_ids = (
            self._tokenize(pa.array(parts))
            for parts in ([_WHITESPACE_PROBE_TEXT], _WHITESPACE_PROBE_TEXT.split())
        )
        self._by_word = full_text_ids.flatten().equals(per_word_ids.flatten())
        self._memo_bytes = memo_bytes
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs for all texts, and each text's offset into it."""
        if not self._by_word:
            ids = self._tokenize(texts)
            return ids.flatten().to_numpy(), ids.offsets.to_numpy()
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[words.offsets.to_numpy()],
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token IDs of distinct words in the cache, tokenizing and caching any misses.

        Slots are found by hash, then checked against the stored word to guard against collisions.
        """
        if (
            self._words.nbytes
            + self._ids.nbytes
            + self._hashes.nbytes
            + self._slots.nbytes
            > self._memo_bytes
        ):
            self._forget()
        data, offsets = unpack_binary(words)
        hashes = hash_spans(data, offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        hashes = hashes[order]
        sorted_words = words.take(order)
        positions = np.searchsorted(self._hashes, hashes)
        slots = self._slots.take(positions, mode="clip")
        is_miss = pc.not_equal(self._words.take(slots), sorted_words).to_numpy(
            zero_copy_only=False
        )

        new_words = sorted_words.filter(is_miss)
        slots[is_miss] = len(self._words) + np.arange(len(new_words))
        self._ids = pa.concat_arrays([self._ids, self._tokenize(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        self._hashes = np.insert(self._hashes, positions[is_miss], hashes[is_miss])
        self._slots = np.insert(self._slots, positions[is_miss], slots[is_miss])
        return self._ids.take(slots[np.argsort(order)])

    def _forget(self) -> None:
        self._words, self._ids = pa.array([""]), pa.array([[]], _TOKEN_IDS_TYPE)
        self._hashes, self._slots = np.zeros(1, np.uint64), np.zeros(1, np.int32)

    def _tokenize(self, texts: pa.Array) -> pa.Array:
        id_batches = [pa.array([], _TOKEN_IDS_TYPE)]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            text_batch = (
                texts.slice(start, _TEXTS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                text_batch, add_special_tokens=False
            )
            id_batches.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(id_batches)


get_span_encoder = lru_cache(maxsize=1)(SpanEncoder)
get_id_encoder = lru_cache(maxsize=1)(IdEncoder)
