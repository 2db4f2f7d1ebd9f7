"""Character n-gram models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998)."""

import sys
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tagshelf.llm.arrays import HASH_MULTIPLIER, lengths_to_offsets

# Vocabulary size of the uniform base distribution, roughly the number of letters in Unicode.
ALPHABET_SIZE = 1 << 17

_SPACE_CODE_POINT = ord(" ")
_DISCOUNT_RANGE = (0.1, 0.9)


class CharNgrams(NamedTuple):
    """Dictionary-encoded n-grams, one ending at each character in a batch of texts.

    Attributes:
        distinct: One row of code points per distinct n-gram.
        rows: For each character, the index of its n-gram in ``distinct``.
        offsets: The offsets that delimit each text in ``rows``.
    """

    distinct: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray


class HashTable(NamedTuple):
    """Lookup table keyed by character sequence hash, with keys sorted for binary search."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, entries: list[tuple[np.ndarray, np.ndarray]]) -> "HashTable":
        keys, values = map(np.concatenate, zip(*entries))
        order = np.argsort(keys)
        return cls(keys[order], values[order].astype(np.float32))

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), default)
        indices = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


class CharacterModel(NamedTuple):
    """The discounted probability of each n-gram and the backoff weight (``left_over``) of each context."""

    discounted: HashTable
    left_over: HashTable

    @classmethod
    def fit(cls, ngrams: CharNgrams) -> "CharacterModel":
        """Fit a model using raw counts for the highest order and continuation counts for lower orders."""
        sequences = ngrams.distinct
        counts = np.bincount(ngrams.rows)
        discounted, backoff_weights = [], []
        while sequences.shape[1]:
            n_singletons = np.count_nonzero(counts == 1)
            n_doubletons = np.count_nonzero(counts == 2)
            discount = np.clip(
                n_singletons / max(n_singletons + 2 * n_doubletons, 1), *_DISCOUNT_RANGE
            )
            contexts, context_indices, successor_counts = np.unique(
                _hashes(sequences[:, :-1]), return_inverse=True, return_counts=True
            )
            context_totals = np.bincount(context_indices, counts)
            discounted.append(
                (
                    _hashes(sequences),
                    (counts - discount) / context_totals[context_indices],
                )
            )
            backoff_weights.append(
                (contexts, discount * successor_counts / context_totals)
            )
            _, unique_indices, counts = np.unique(
                _hashes(sequences[:, 1:]), return_index=True, return_counts=True
            )
            sequences = sequences[unique_indices, 1:]
        return cls(HashTable.of(discounted), HashTable.of(backoff_weights))


def compute_probabilities(
    models: list[CharacterModel], sequences: np.ndarray
) -> np.ndarray:
    """Compute each model's probability of the last character in each row, given the preceding characters."""
    result = np.full((len(models), len(sequences)), 1 / ALPHABET_SIZE)
    for start in reversed(range(sequences.shape[1])):
        ngrams, ngram_indices = np.unique(
            _hashes(sequences[:, start:]), return_inverse=True
        )
        contexts, context_indices = np.unique(
            _hashes(sequences[:, start:-1]), return_inverse=True
        )
        for probabilities, model in zip(result, models):
            probabilities *= model.left_over.get(contexts, 1.0)[context_indices]
            probabilities += model.discounted.get(ngrams, 0.0)[ngram_indices]
    return result


def compute_cross_entropies(
    models: list[CharacterModel], ngrams: CharNgrams
) -> np.ndarray:
    """Compute cross-entropy in bits per character, with a row per text and a column per model. Empty texts score 0."""
    lengths = np.diff(ngrams.offsets)
    result = np.zeros((len(lengths), len(models)))
    non_empty = lengths > 0
    for column, bits in enumerate(
        -np.log2(compute_probabilities(models, ngrams.distinct))
    ):
        result[non_empty, column] = (
            np.add.reduceat(bits[ngrams.rows], ngrams.offsets[:-1][non_empty])
            / lengths[non_empty]
        )
    return result


def extract_char_ngrams(texts: list[str], order: int) -> CharNgrams:
    """Extract character n-grams from whole texts, lowercased and with each run of non-letters collapsed to a space."""
    padding = " " * (order - 1)
    joined = "".join(f"{padding}{text} " for text in texts)
    symbols = _build_normalisation_table()[
        np.frombuffer(joined.encode("utf-32-le"), "<u4")
    ]
    starts = lengths_to_offsets(
        np.array([len(text) + order for text in texts], np.int64)
    )
    is_letter = symbols != _SPACE_CODE_POINT
    is_scored = is_letter | np.roll(is_letter, 1)
    # Keep the leading padding as context for the first letters of each text, but do not score it.
    keep_mask = is_scored.copy()
    keep_mask[starts[:-1, None] + np.arange(order - 1)] = True

    windows = np.lib.stride_tricks.sliding_window_view(
        np.append(symbols[keep_mask], np.uint32(_SPACE_CODE_POINT)), order
    )
    window_indices = np.flatnonzero(is_scored[keep_mask]) - (order - 1)
    encoded = pa.array(_hashes(windows)[window_indices]).dictionary_encode()
    rows = encoded.indices.to_numpy().astype(np.intp)
    unique_indices = np.empty(len(encoded.dictionary), np.intp)
    unique_indices[rows] = window_indices
    return CharNgrams(
        windows[unique_indices],
        rows,
        lengths_to_offsets(np.add.reduceat(is_scored, starts[:-1], dtype=np.int64)),
    )


def _hashes(sequences: np.ndarray) -> np.ndarray:
    hashes = np.full(len(sequences), HASH_MULTIPLIER)
    for column in sequences.T:
        hashes += column
        hashes *= HASH_MULTIPLIER
    return hashes


@cache
def _build_normalisation_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and combining marks and maps the rest to a space."""
    normalised = (
        (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in "LM"
            else _SPACE_CODE_POINT
        )
        for character in map(chr, range(sys.maxunicode + 1))
    )
    return np.fromiter(normalised, np.uint32)
