"""Vectorized word tokenization and shingling of text batches into arrays of 64-bit hashes."""

import unicodedata
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from spotgrid.llm.arrays import (
    splitmix64,
    sizes_to_offsets,
    concat_ranges,
    iter_strings,
    iter_utf8_bytes,
)

SPACE = ord(" ")
# Typical size of a word plus its separator, used to size shards before tokenization.
BYTES_PER_WORD = 6

_ASCII_WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_ASCII_CASEFOLD_TABLE = _ASCII_WHITESPACE_TABLE.lower()


class Words(NamedTuple):
    """A tokenized batch of texts. The words of text ``i`` are at ``offsets[i]:offsets[i + 1]``.

    ``starts`` and ``ends`` are relative to the start of the text containing each word. A null text
    has no words.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing the word at each position."""
        return np.searchsorted(self.offsets, positions, "right") - 1


def spaced_words(texts: pa.Array) -> Words:
    """Tokenize on ASCII whitespace, lowercasing A-Z. Word spans are measured in bytes."""
    encoded = list(iter_utf8_bytes(texts))
    normalized = b" ".join([b"", *encoded, b""]).translate(_ASCII_CASEFOLD_TABLE)
    return _words(
        np.frombuffer(normalized, np.uint8),
        _text_start_offsets(encoded),
        _hash_byte_ranges,
    )


def encode_words(texts: pa.Array) -> Words:
    """Tokenize on ASCII whitespace, preserving case. Word spans are measured in bytes.

    Words are dictionary-encoded instead of hashed, so two ids are equal exactly when the words are.
    """
    encoded = list(iter_utf8_bytes(texts))
    normalized = b" ".join([b"", *encoded, b""]).translate(_ASCII_WHITESPACE_TABLE)
    return _words(
        np.frombuffer(normalized, np.uint8),
        _text_start_offsets(encoded),
        _factorize_byte_ranges,
    )


def alphanumeric_words(texts: pa.Array) -> Words:
    """Tokenize into lowercased runs of letters, marks and digits, with spans in characters."""
    return _words(*normalize_code_points(texts, "LMN"), _hash_byte_ranges)


def normalize_code_points(
    texts: pa.Array, categories: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the concatenated, space-padded texts and each text's start offset.

    Characters of the given major Unicode categories are lowercased, and all others become spaces.
    """

    def normalize_char(character: str) -> str:
        return (
            character.lower()[0]
            if unicodedata.category(character)[0] in categories
            else " "
        )

    decoded = list(iter_strings(texts))
    code_points = np.frombuffer(
        " ".join(["", *decoded, ""]).encode("utf-32-le"), np.uint32
    )
    lookup_table = np.bincount(code_points).astype(np.uint32)
    distinct_codes = np.flatnonzero(lookup_table)
    lookup_table[distinct_codes] = [
        ord(normalize_char(chr(code))) for code in distinct_codes.tolist()
    ]
    return lookup_table.take(code_points), _text_start_offsets(decoded)


def shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every full sliding window of ``size`` consecutive words."""
    num_shingles = max(len(word_hashes) - size + 1, 0)
    weighted_sums = np.zeros(num_shingles, np.uint64)
    for offset, multiplier in enumerate(splitmix64(np.arange(size)) | 1):
        weighted_sums += (
            word_hashes[offset : offset + num_shingles].astype(np.uint64, copy=False)
            * multiplier
        )
    return splitmix64(weighted_sums)


def _text_start_offsets(texts: list[str] | list[bytes]) -> np.ndarray:
    return sizes_to_offsets([len(text) + 1 for text in texts]) + 1


def _words(
    code_units: np.ndarray, text_starts: np.ndarray, encode_fn: Callable
) -> Words:
    in_word = code_units != SPACE
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    hashes = encode_fn(
        code_units.tobytes(),
        starts * code_units.itemsize,
        (ends - starts) * code_units.itemsize,
    )
    offsets = np.searchsorted(starts, text_starts)
    base_offsets = np.repeat(text_starts[:-1], np.diff(offsets))
    return Words(hashes, starts - base_offsets, ends - base_offsets, offsets)


def _factorize_byte_ranges(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Dictionary-encode byte ranges, assigning one integer id to each distinct value."""
    boundaries = np.append(np.column_stack((starts, starts + lengths)), len(data))
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    ranges_and_gaps = pa.Array.from_buffers(pa.large_binary(), 2 * len(starts), buffers)
    return (
        ranges_and_gaps.take(2 * np.arange(len(starts)))
        .dictionary_encode()
        .indices.to_numpy()
    )


def _hash_byte_ranges(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte ranges in 8-byte blocks, mixing the remaining length into each block."""
    blocks = np.ndarray(len(data), "<i8", data + bytes(8), strides=1)

    def hash_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        unused_bits = 8 * np.maximum(8 - remaining_bytes, 0)
        return splitmix64(
            (blocks[offsets] << unused_bits) ^ (remaining_bytes * 0x2545F4914F6CDD1D)
        )

    hashes = hash_blocks(starts, lengths)
    multi_block_idx = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[multi_block_idx] - 1) // 8
    range_idx = np.repeat(multi_block_idx, extra_block_counts)
    block_offsets = 8 * concat_ranges(1, extra_block_counts)
    np.add.at(
        hashes,
        range_idx,
        hash_blocks(
            starts[range_idx] + block_offsets, lengths[range_idx] - block_offsets
        ),
    )
    return hashes
