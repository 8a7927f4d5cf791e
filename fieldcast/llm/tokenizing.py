"""Encoding batches of texts with a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fieldcast.llm.words import from_bytes, split_words, get_bytes_and_offsets

# The ids of so many words are remembered in a Python worker, at about 50 bytes each.
MAX_CACHED_WORDS = 690_000
_WORD_IDS_SCHEMA = pa.schema({"word": pa.large_string(), "ids": pa.large_binary()})

# How a lower-casing word tokenizer is defined. No step looks across white space, which is dropped.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Those steps neither change nor split such a word, so it can go straight to the model's merges.
_PLAIN_WORD_PATTERN = re.compile("[a-zß-öø-ÿа-я]+")


class TextEncoder:
    """Gives the ids that the tokenizer gives each whole text, without added special tokens.

    With a word tokenizer, a text's ids are those of its words in a row. Then a word is encoded once
    rather than at each occurrence, which is several times faster.
    """

    def __init__(self, definition: str) -> None:
        # A task has one core, so the library shouldn't start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.word_by_word = _is_word_tokenizer(json.loads(definition))
        self._remembered = _WORD_IDS_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the texts' offsets among them."""
        if not self.word_by_word:
            packed = pa.array(map(self._of_text, texts.to_pylist()), pa.large_binary())
            data, offsets = get_bytes_and_offsets(packed)
            return data.view(np.uint32), offsets // 4
        words = split_words(_normalize_word_forms(texts))
        data, offsets = get_bytes_and_offsets(
            self._of_vocabulary(words.vocabulary).take(words.ids)
        )
        return data.view(np.uint32), offsets[words.offsets] // 4

    def _of_vocabulary(self, vocabulary: pa.Array) -> pa.Array:
        places = pc.index_in(self._remembered["word"], vocabulary)
        known = places.drop_null().to_numpy()
        new = np.delete(np.arange(len(vocabulary)), known)
        new_words = vocabulary.take(new)
        new_ids = pa.array(self._of_words(new_words.to_pylist()), pa.large_binary())
        ids = pa.concat_arrays(
            [*self._remembered["ids"].filter(places.is_valid()).chunks, new_ids]
        )

        # Frequent words come early, so a full memory loses little by taking no more.
        learned = pa.table([new_words, new_ids], schema=_WORD_IDS_SCHEMA)
        learned = learned[: MAX_CACHED_WORDS - len(self._remembered)]
        learned = learned.filter(pc.less(pc.binary_length(learned["word"]), 32))
        if len(learned):
            self._remembered = pa.concat_tables([self._remembered, learned])
        return ids.take(np.argsort(np.concatenate([known, new])))

    def _of_words(self, words: list[str]) -> Iterator[bytes]:
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        merge = self._tokenizer.model.tokenize
        for word in words:
            if _PLAIN_WORD_PATTERN.fullmatch(word):
                piece = word if word.isascii() else split(word)[0][0]
                yield array("I", [token.id for token in merge(piece)]).tobytes()
            else:
                yield self._of_text(word)

    def _of_text(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return array("I", encoding.ids).tobytes()


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> TextEncoder:
    """The encoder of this Python worker, which keeps what it remembers from task to task."""
    return TextEncoder(definition)


def _normalize_word_forms(texts: pa.Array) -> pa.Array:
    """Turn ``Word,`` into ``word ,``, which a word tokenizer encodes the same."""
    data, offsets = get_bytes_and_offsets(texts)
    # A capital stays if an accent may follow, or if lower case could spell a special token.
    capitals = np.flatnonzero((data[:-1] - np.uint8(ord("A")) < 26) & (data[1:] < 0x80))
    has_tag = pc.match_substring_regex(texts, "<[A-Za-z|/]+>").to_numpy(
        zero_copy_only=False
    )
    data = data.copy()
    data[capitals[~has_tag[np.searchsorted(offsets, capitals, "right") - 1]]] |= 0x20

    stops = 1 + np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    cuts = stops[data[stops - 1] - np.uint8(ord("a")) < 26]
    return from_bytes(
        np.insert(data, cuts, ord(" ")), offsets + np.searchsorted(cuts, offsets)
    )


def _is_word_tokenizer(definition: dict) -> bool:
    return (
        (definition["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORD_PRE_TOKENIZERS
        and all(
            re.fullmatch("<[a-z|/]+>", tag["content"])
            for tag in definition["added_tokens"]
        )
        and not definition["model"].get("dropout")
    )
