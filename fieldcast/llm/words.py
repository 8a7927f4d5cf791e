"""Vectorized word splitting for Arrow text batches, without creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fieldcast.llm.arrays import lengths_to_offsets

# Translation table that maps non-alphanumeric ASCII characters to spaces.
_ASCII_TERM_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and per-value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, arrow_type=pa.large_string()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets. Inverse of :func:`get_bytes_and_offsets`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (0x09-0x0D or 0x20)."""
    return (data != 0x20) & (data - np.uint8(0x09) > 4)


def word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's start and exclusive end byte positions, and per-text word offsets."""
    in_word = is_word_byte(data)
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def extract_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return all words in order, with per-text offsets."""
    data, offsets = get_bytes_and_offsets(texts)
    starts, ends, word_offsets = word_bounds(data, offsets)
    word_bytes = np.frombuffer(data.tobytes().translate(None, b" \t\n\v\f\r"), np.uint8)
    return from_bytes(word_bytes, lengths_to_offsets(ends - starts)), word_offsets


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a text batch. String operations run once per distinct word."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def encode(cls, words: pa.Array, offsets: np.ndarray) -> Words:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        return hashes[self.ids]

    def ids_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in ``vocabulary``, or ``len(vocabulary)`` for unknown words."""
        indices = pc.index_in(self.vocabulary, vocabulary).fill_null(len(vocabulary))
        return indices.to_numpy()[self.ids]


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, without normalizing the words."""
    return Words.encode(*extract_words(texts))


def split_terms(texts: pa.Array) -> Words:
    """Split texts into lowercase terms: runs of Unicode letters, marks and digits."""
    return Words.encode(*extract_terms(texts))


def lookup_term_ids(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return term IDs and per-text offsets. Out-of-vocabulary terms get ``len(vocabulary)``."""
    terms, offsets = extract_terms(texts)
    return pc.index_in(terms, vocabulary).fill_null(len(vocabulary)).to_numpy(), offsets


def extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all terms in order, with per-text offsets."""
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    normalized = np.frombuffer(bytearray(data).translate(_ASCII_TERM_BYTES), np.uint8)
    non_ascii_indices = np.flatnonzero(normalized >= 0x80)
    codepoints = np.frombuffer(
        normalized[non_ascii_indices].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    distinct = np.unique(codepoints)
    characters = pa.array(map(chr, distinct), pa.string())
    is_separator = pc.match_substring_regex(characters, r"[^\pL\pM\pN]").to_numpy(
        zero_copy_only=False
    )
    byte_lengths = 2 + (codepoints >= 0x800) + (codepoints >= 0x10000)
    normalized[
        non_ascii_indices[
            np.repeat(np.isin(codepoints, distinct[is_separator]), byte_lengths)
        ]
    ] = 0x20
    return extract_words(from_bytes(normalized, offsets))
