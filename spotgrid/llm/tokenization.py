"""Wrappers for pretrained tokenizers that expose the bytes of each token.

A tokenizer file is read once and serialized with the tasks, so executors do not need a copy. Most
vocabularies have no token that spans a word and the following space. In that case texts are split
at those spaces, and a task encodes each distinct part only once per multi-megabyte batch. If a
vocabulary does have such a token, each text is encoded as a single part.
"""

import base64
import os
from collections.abc import Iterable, Iterator, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from spotgrid.llm.arrays import (
    flattened,
    to_list_array,
    sizes_to_offsets,
    chunk_by_size,
    chunk_texts,
)
from spotgrid.llm.shards import coalesce_batches
from spotgrid.llm.words import SPACE

_BYTES_PER_VOCABULARY = 1 << 24
_BYTES_PER_CALL = 1 << 12

# Bytes that map to themselves in a byte-level vocabulary. The rest map to code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Possible final UTF-8 bytes of a whitespace character. U+3000 is the highest such code point.
_WHITESPACE_FINAL_BYTES = sorted(
    {chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()}
)
# Common byte-level BPE pre-tokenization pattern: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


class Tokenizer(Protocol):
    """Tokenizer interface required for alignment. ``token_bytes`` is indexed by token ID."""

    token_bytes: pa.BinaryArray

    def encode(self, parts: list[str]) -> pa.ListArray:
        """Return the token IDs of each space-prefixed part, without special tokens."""


class ByteLevelTokenizer:
    """Byte-level BPE from the ``tokenizers`` library. Special tokens are encoded as plain text."""

    def __init__(self, path: str) -> None:
        self._tokenizer = tokenizers.Tokenizer.from_file(path)
        unicode_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
        )
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        decoded = [
            token.translate(unicode_to_byte).encode("latin-1", "replace")
            for token in tokens
        ]
        self.token_bytes = pa.array(decoded, pa.binary())

    def encode(self, parts: list[str]) -> pa.ListArray:
        # Set on every call because this flag is lost when the tokenizer is serialized for a task.
        self._tokenizer.encode_special_tokens = True
        encoding = self._tokenizer.encode(
            parts, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(parts))
        return to_list_array(np.array(encoding.ids, np.int32), sizes)


class TiktokenTokenizer:
    """Byte-level BPE from a ``tiktoken`` ranks file, which does not include the split pattern."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN) -> None:
        with open(path, "rb") as ranks_file:
            vocab = {
                int(rank): base64.b64decode(data)
                for data, rank in map(bytes.split, ranks_file)
            }
        ranks = {token: rank for rank, token in vocab.items()}
        self._encoding = tiktoken.Encoding(
            path, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        tokens_by_rank = [vocab.get(rank, b"") for rank in range(max(vocab) + 1)]
        self.token_bytes = pa.array(tokens_by_rank, pa.binary())

    def encode(self, parts: list[str]) -> pa.ListArray:
        return pa.array(
            map(self._encoding.encode_ordinary, parts), pa.list_(pa.int32())
        )


class SentencePieceTokenizer:
    """SentencePiece BPE model that adds its own leading space to each text."""

    def __init__(self, path: str) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.token_bytes = pa.array(
            map(self._bytes, range(len(self._model))), pa.binary()
        )

    def encode(self, parts: list[str]) -> pa.ListArray:
        ids = self._model.encode([part[1:] for part in parts], num_threads=1)
        return pa.array(ids, pa.list_(pa.int32()))

    def _bytes(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        if self._model.is_byte(token_id):
            return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
        return piece.replace("▁", " ").encode()


def load_tokenizer(name: str, folder: str | None = None) -> Tokenizer:
    """Load the tokenizer file ``name`` from ``folder``, which defaults to ``TOKENIZER_DIR``.

    Raises:
        ValueError: If the extension is not ``.json``, ``.tiktoken`` or ``.model``, or if the
            tokenizer does not preserve case or spaces, which would prevent aligning most texts.
    """
    classes = {
        ".json": ByteLevelTokenizer,
        ".tiktoken": TiktokenTokenizer,
        ".model": SentencePieceTokenizer,
    }
    if not (tokenizer_cls := classes.get(os.path.splitext(name)[1])):
        raise ValueError(f"{name} has none of the extensions {list(classes)}")
    tokenizer = tokenizer_cls(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    if _encode_lossless(
        tokenizer, pa.array([b" A plain text."], pa.large_binary())
    ).null_count:
        raise ValueError(f"The tokens of {name} do not spell the text that they encode")
    return tokenizer


def tokenize_batches(
    batches: Iterable[pa.RecordBatch], encoders: Sequence[Tokenizer]
) -> Iterator[tuple[pa.RecordBatch, list[pa.ListArray]]]:
    """Yield batch slices along with each tokenizer's token IDs for the space-prefixed ``text``.

    A text gets no tokens if it is null or empty, or if any tokenizer fails to round-trip it.
    """
    split_words = not any(map(_has_cross_word_tokens, encoders))
    for batch in coalesce_batches(batches, _BYTES_PER_VOCABULARY, lambda b: b.nbytes):
        parts, part_counts = _split_texts(batch["text"], split_words)
        lookups = [_encode_lossless(encoder, parts.dictionary) for encoder in encoders]
        is_lossy = np.logical_or.reduce(
            [np.array(lookup.is_null()) for lookup in lookups]
        )
        part_ids = parts.indices.to_numpy()
        offsets = sizes_to_offsets(part_counts)
        for chunk in chunk_texts(batch["text"]):
            chunk_part_ids, rows = (
                part_ids[offsets[chunk.start] : offsets[chunk.stop]],
                batch[chunk],
            )
            row_indices = np.repeat(np.arange(len(rows)), part_counts[chunk])
            is_valid = ~np.isin(row_indices, row_indices[is_lossy[chunk_part_ids]])
            row_offsets = np.searchsorted(
                row_indices[is_valid], np.arange(len(rows) + 1)
            )
            encoded = (
                flattened(lookup.take(chunk_part_ids[is_valid])) for lookup in lookups
            )
            yield rows, [
                to_list_array(ids, np.diff(sizes_to_offsets(sizes)[row_offsets]))
                for ids, sizes in encoded
            ]


def _has_cross_word_tokens(tokenizer: Tokenizer) -> bool:
    """Return whether any token spans a word boundary at which :func:`_split_texts` would split."""
    whitespace_bytes = "".join(rf"\x{byte:02x}" for byte in _WHITESPACE_FINAL_BYTES)
    return pc.any(
        pc.match_substring_regex(tokenizer.token_bytes, f"[^{whitespace_bytes}] ")
    ).as_py()


def _split_texts(
    texts: pa.Array, split_words: bool
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Prefix each non-empty text with a space and optionally split before spaces following a word.

    Returns the dictionary-encoded parts and the number of parts per text.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    data = b"".join(b" " + text for text in texts.to_pylist() if text)
    sizes = pc.binary_length(texts).to_numpy()
    byte_values = np.frombuffer(data, np.uint8)
    text_offsets = sizes_to_offsets(sizes + (sizes > 0))
    is_boundary = np.append(byte_values == SPACE, True) & split_words
    is_boundary[1:] &= ~np.isin(np.arange(256), _WHITESPACE_FINAL_BYTES)[byte_values]
    # Keep a trailing space attached to its word, because SentencePiece cannot encode it alone.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    part_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(part_offsets), pa.py_buffer(data)]
    parts = pa.Array.from_buffers(pa.large_binary(), len(part_offsets) - 1, buffers)
    return parts.dictionary_encode(), np.diff(
        np.searchsorted(part_offsets, text_offsets)
    )


def _encode_lossless(encoder: Tokenizer, parts: pa.Array) -> pa.ListArray:
    """Return the token IDs of each part, or null if they do not decode to the original bytes."""
    encoded_chunks = [pa.array([], pa.list_(pa.int32()))]
    for chunk in chunk_by_size(pc.binary_length(parts).to_numpy(), _BYTES_PER_CALL):
        texts = [part.decode(errors="replace") for part in parts[chunk].to_numpy(False)]
        encoded_chunks.append(encoder.encode(texts))
    encoded = pa.concat_arrays(encoded_chunks)
    ids, sizes = flattened(encoded)
    decoded = pc.binary_join(to_list_array(encoder.token_bytes.take(ids), sizes), b"")
    return pc.if_else(pc.equal(decoded.cast(parts.type), parts), encoded, None)
