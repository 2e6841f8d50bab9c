"""Vectorised word splitting and hashing for batches of texts.

Words and n-grams are identified by 64-bit hashes, so any given pair collides with probability 2^-64.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from skyledger.llm.batches import utf8_bytes

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The two SplitMix64 multipliers and its increment.
_FIRST, _SECOND, _GOLDEN = np.array(
    [0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15], np.uint64
)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_MAX_VECTORISED_BYTES = 32
_SPACE = ord(" ")


def _build_translation_table(separators: str) -> bytes:
    """Build a translation table that lowercases ASCII letters and maps ``separators`` to spaces."""
    source = string.ascii_uppercase + separators
    target = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(source.encode(), target.encode())


WHITE_SPACE_TRANSLATION = _build_translation_table(WHITE_SPACE)
PUNCTUATION_TRANSLATION = _build_translation_table(WHITE_SPACE + string.punctuation)


@dataclass(frozen=True)
class WordHashes:
    """Concatenated word hashes for a batch of texts. The hashes of text ``i`` start at ``offsets[i]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def of(self, text_index: int) -> np.ndarray:
        return self.hashes[self.offsets[text_index] : self.offsets[text_index + 1]]


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the SplitMix64 mixer, a different pseudo-random permutation of the uint64 values for each ``seed``."""
    mixed = values + np.uint64((seed + 1) * int(_GOLDEN) % 2**64)
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def split_words(
    texts: pa.Array, translation_table: bytes = WHITE_SPACE_TRANSLATION
) -> WordHashes:
    """Split ``texts`` into words and hash them, lowercasing ASCII letters. ``texts`` must not contain nulls."""
    data, offsets = utf8_bytes(texts)
    # Insert a space before each text, and pad the end so an eight-byte read from any word stays in bounds.
    normalised = (
        np.insert(data, offsets[:-1], _SPACE).tobytes().translate(translation_table)
        + b" " * 8
    )
    in_word = np.frombuffer(normalised, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    return WordHashes(
        _hash_spans(normalised, starts, lengths),
        np.searchsorted(starts, offsets + np.arange(len(offsets))),
    )


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a hash for each window of ``n`` consecutive words."""
    num_ngrams = max(len(hashes) - n + 1, 0)
    combined = hashes[:num_ngrams]
    for offset in range(1, n):
        combined = combined * _GOLDEN + hashes[offset : offset + num_ngrams]
    return mix64(combined, n)


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = (
        mix64(uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
        + lengths.astype(np.uint64) * _SECOND
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_VECTORISED_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS.take(remaining_bytes, mode="clip")
            )
        )
        pending = pending[remaining_bytes > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes
