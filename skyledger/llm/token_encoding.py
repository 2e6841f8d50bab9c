"""Encode texts as token ids with the ``tokenizers`` library, caching the encodings of repeated words."""

import json
import os
import string
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from skyledger.llm.batches import utf8_bytes

REMEMBERED_PIECES = 2**20
REMEMBERED_BYTES = 2**24
PIECES_AT_A_TIME = 4_096
# Lead bytes of the multi-byte UTF-8 sequences that can encode whitespace.
_WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)


class TextEncoder:
    """Caching equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, built from a tokenizer's JSON.

    A byte-level tokenizer never merges across certain boundaries. Texts are split into pieces at those boundaries,
    and only uncached pieces are passed to the tokenizer. Other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._marks_cut = _safe_split_byte_pairs(json.loads(tokenizer_json))
        self._pieces = pa.array([], pa.large_string())
        self._piece_ids = pa.array([], pa.large_list(pa.uint32()))

    @property
    def greatest_id(self) -> int:
        return max(Tokenizer.from_str(self._definition).get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts``, and each text's start offset plus the final end offset."""
        data, text_offsets = utf8_bytes(texts)
        piece_offsets = self._cuts(data, text_offsets)
        ids = self._ids_of(
            pa.LargeStringArray.from_buffers(
                len(piece_offsets) - 1, pa.py_buffer(piece_offsets), pa.py_buffer(data)
            )
        )
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(piece_offsets, text_offsets)],
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_splittable = self._marks_cut[data[:-1], data[1:]]
        is_space = data[:-1] == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = is_splittable & is_space
        is_boundary[1:-1] |= is_splittable & ~is_space
        # A byte pair that spans two texts must not introduce a split in the first text.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        dict_encoded = pieces.dictionary_encode()
        # Build the hash table on this batch's pieces and probe it with the cache, which keeps the table small.
        dict_indices = (
            pc.index_in(self._pieces, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1, np.int32)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        cache_misses = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(cache_misses)
        )
        all_pieces = pa.concat_arrays([self._pieces, cache_misses])
        all_ids = pa.concat_arrays([self._piece_ids, *self._encode_new(cache_misses)])
        # Frequent pieces tend to appear first, so keep the earliest entries when the cache is full.
        cache_size = min(
            REMEMBERED_PIECES,
            np.searchsorted(utf8_bytes(all_pieces)[1], REMEMBERED_BYTES, "right") - 1,
        )
        self._pieces, self._piece_ids = all_pieces[:cache_size], all_ids[:cache_size]
        return all_ids.take(cache_indices).take(dict_encoded.indices)

    def _encode_new(self, pieces: pa.Array) -> Iterator[pa.Array]:
        for start in range(0, len(pieces), PIECES_AT_A_TIME):
            batch = pieces.slice(start, PIECES_AT_A_TIME).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            yield pa.array(
                [encoding.ids for encoding in encodings], self._piece_ids.type
            )


def _safe_split_byte_pairs(config: dict) -> np.ndarray:
    """Return a mask of the byte pairs that mark a safe split: before a word's leading space or after its last letter."""
    is_splittable = np.zeros((256, 256), bool)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer["add_prefix_space"]
    )
    is_context_sensitive = any(
        token[flag]
        for token in added_tokens
        for flag in ("lstrip", "rstrip", "single_word")
    )
    if (
        is_plain_byte_level
        and not is_context_sensitive
        and not config.get("normalizer")
    ):
        visible_bytes = [
            byte
            for byte in (*range(0x21, 0x7F), *range(0xC2, 0xF5))
            if byte not in _WIDE_SPACE_LEADS
        ]
        is_splittable[ord(" "), visible_bytes] = True
        letters = string.ascii_letters
        non_letters = string.digits + string.punctuation + string.whitespace
        is_splittable[np.ix_(list(letters.encode()), list(non_letters.encode()))] = True
        for token in added_tokens:
            for pair in pairwise(token["content"].encode()):
                is_splittable[pair] = False
    return is_splittable
