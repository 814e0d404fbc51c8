"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

import json
import os
import re
from dataclasses import dataclass
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from vinledger.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    to_binaries,
    to_bytes,
)

DEFAULT_FILE = "byte_bpe_50k.json"

# DataFrames store token ids as binary values of little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
# Target bytes of text per encoding batch.
BATCH_BYTES = 4 << 20

_MAX_REMEMBERED_WORDS = 600_000
_MAX_CACHE_BYTES = 16 << 20
_WORDS_PER_STRING = 256
_STRINGS_PER_CALL = 64

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# Every non-ASCII whitespace character starts with one of the first four excluded bytes. '<' may
# start a special token, before which whitespace is encoded as if it ended the text.
_STARTS_WORD = (np.arange(256) > 32) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3, ord("<")]
)


def _respects_word_boundaries(token: dict) -> bool:
    """Check that an added token starts with '<' and neither contains nor depends on whitespace."""
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return (
        not is_context_sensitive
        and re.fullmatch("<[!-~]+", token["content"]) is not None
    )


def _supports_per_word_encoding(definition: dict) -> bool:
    """Check for a plain byte-level BPE, where no token crosses the space before a word."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        definition["normalizer"] is None
        and (pre_tokenizer.get("type"), model["type"]) == ("ByteLevel", "BPE")
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(map(_respects_word_boundaries, definition["added_tokens"]))
    )


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer shipped with tasks, so executors don't need the tokenizer file."""

    definition: str
    size: int
    # Byte length of each token, indexed by id; None if per-word encoding is unsupported.
    token_bytes: np.ndarray | None
    specials_as_text: bool

    @classmethod
    def load(cls, path: str | None = None, specials_as_text: bool = False) -> Self:
        """Read a tokenizer's JSON file, by default `DEFAULT_FILE` in `$TOKENIZER_DIR`.

        By default, a special token in the input maps to its own id, as in the library. With
        `specials_as_text` it is encoded as plain text, which prevents special token injection.
        """
        tokenizer = Tokenizer.from_file(
            path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_FILE}"
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        definition = tokenizer.to_str()
        token_to_id = tokenizer.get_vocab()
        lengths = np.zeros(max(token_to_id.values()) + 1, np.int32)
        lengths[list(token_to_id.values())] = list(map(len, token_to_id))
        by_word = _supports_per_word_encoding(json.loads(definition))
        return cls(
            definition, len(lengths), lengths if by_word else None, specials_as_text
        )

    def narrowest_type(self, end_id: int) -> np.dtype:
        """Return uint16 if it can hold all token ids and `end_id`, otherwise uint32."""
        return np.dtype("<u2") if max(self.size - 1, end_id) < 1 << 16 else ID_TYPE


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mark whitespace directly before a word of the same text, in a mask of size `len(data) + 1`."""
    starts = np.zeros(len(data) + 1, bool)
    starts[:-2] = _IS_SPACE[data[:-1]] & _STARTS_WORD[data[1:]]
    starts[offsets - 1] = False
    return starts


class Encoder:
    """Encodes texts within a single Spark task.

    Most words in a corpus repeat, so token ids are cached per word when the tokenizer allows it,
    and only cache misses are tokenized. The result is the same as encoding whole texts.
    """

    def __init__(self, vocabulary: Vocabulary, end_id: int) -> None:
        # Avoid oversubscription: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.encode_special_tokens = vocabulary.specials_as_text
        self._token_bytes = vocabulary.token_bytes
        self._end_id = end_id
        self._type = vocabulary.narrowest_type(end_id)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, appending the end id to each; return flat ids and counts per text."""
        by_word = self._token_bytes is not None
        ids, offsets = (
            self._encode_by_word(texts) if by_word else self._encode_whole(texts)
        )
        return np.insert(ids, offsets[1:], self._end_id), np.diff(offsets) + 1

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.zeros(0, self._type)], []
        for start in range(0, len(texts), _STRINGS_PER_CALL):
            batch = texts[start : start + _STRINGS_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    self._type,
                )
            )
            lengths += map(len, encodings)
        return np.concatenate(ids), lengths_to_offsets(np.array(lengths, np.int64))

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if (
            len(self._words) > _MAX_REMEMBERED_WORDS
            or self._words.nbytes > _MAX_CACHE_BYTES
        ):
            self._forget()
        data, offsets = to_bytes(texts)
        is_boundary = _word_starts(data, offsets)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        cached_count = len(self._words)

        # Put cached words first so their dictionary indices stay stable.
        dict_array = pa.concat_arrays(
            [self._words, to_binaries(data, boundaries)]
        ).dictionary_encode()
        self._words, word_indices = (
            dict_array.dictionary,
            dict_array.indices.to_numpy()[cached_count:],
        )
        self._learn(self._words[cached_count:])

        starts = self._offsets[word_indices]
        lengths = self._offsets[word_indices + 1] - starts
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[boundaries.searchsorted(offsets)],
        )

    def _learn(self, words: pa.Array) -> None:
        """Cache new words: encode them as concatenated strings, then split the ids by byte offset."""
        data, offsets = to_bytes(words)
        # A text's first word has no leading space and would merge with the previous word.
        is_string_start = ~_word_starts(data, offsets)[offsets]
        is_string_start[::_WORDS_PER_STRING] = True
        ids, _ = self._encode_whole(
            to_binaries(data, offsets[is_string_start]).cast(pa.string())
        )
        ends = lengths_to_offsets(self._token_bytes[ids]).searchsorted(offsets[1:])
        self._offsets = np.concatenate([self._offsets, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids])

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids, self._offsets = np.zeros(0, self._type), np.zeros(1, np.int64)
