"""Text tokenization with a word-level cache, so that each distinct word is tokenized only once."""

from __future__ import annotations

import os
from array import array
from functools import cached_property, lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm import arrays
from tillhouse.llm.text import SPACE, TextBatch, to_python_strings

_WORD_CACHE_SIZE = 750_000
_WORDS_PER_LINE = 200

# The last two UTF-8 bytes of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code_point).encode()[-2:])
    for code_point in range(128, 0x3001)
    if chr(code_point).isspace()
]


class TextEncoder:
    """Caching encoder that produces the same ids as tokenizing the full text, without adding special tokens."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}

    def encode(self, column: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``eos_id`` after each text, and the token count per text."""
        if not self._words_are_independent:
            encoded = [
                array("I", [*token_ids, eos_id])
                for token_ids in self._ids(to_python_strings(column))
            ]
            return np.frombuffer(b"".join(encoded), np.uint32), np.array(
                [len(token_ids) for token_ids in encoded]
            )

        texts = TextBatch.of(column)
        starts = _find_word_starts(texts)
        words = arrays.to_binary_array(
            texts.data, np.diff(starts, append=len(texts.data))
        ).dictionary_encode()
        entries = [
            *self._word_ids(np.asarray(words.dictionary).tolist()),
            array("I", [eos_id]).tobytes(),
        ]
        token_ids, entry_lengths = arrays.flatten_binary(
            pa.array(entries, pa.binary()), np.uint32
        )
        word_offsets = np.searchsorted(starts, texts.offsets)
        entry_indices = words.indices.to_numpy().astype(np.int64)
        entry_indices[word_offsets[1:] - 1] = len(entries) - 1
        token_counts = entry_lengths[entry_indices]
        return token_ids[
            arrays.concat_ranges(
                arrays.lengths_to_offsets(entry_lengths)[entry_indices], token_counts
            )
        ], np.add.reduceat(token_counts, word_offsets[:-1])

    @cached_property
    def _words_are_independent(self) -> bool:
        """True if no token crosses or depends on the boundary from a visible character to whitespace."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self._tokenizer.normalizer is None
            and None not in map(self._tokenizer.token_to_id, ByteLevel.alphabet())
            and not any(
                token.rstrip or any(map(str.isspace, token.content))
                for token in added_tokens
            )
        )

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _word_ids(self, words: list[bytes]) -> list[bytes]:
        if len(self._known) > _WORD_CACHE_SIZE:
            # Frequent words tend to be cached first, so evict the newest entries.
            self._known = dict(islice(self._known.items(), _WORD_CACHE_SIZE * 2 // 3))
        entries = list(map(self._known.get, words))
        cache_misses = [index for index, entry in enumerate(entries) if entry is None]
        decoded = {
            index: words[index].decode(errors="replace") for index in cache_misses
        }
        joinable = {
            index: word
            for index, word in decoded.items()
            if word[0] == " " and not word[-1].isspace()
        }
        standalone = {
            index: word for index, word in decoded.items() if index not in joinable
        }
        encoded = [
            array("I", token_ids).tobytes()
            for token_ids in self._ids(list(standalone.values()))
        ]
        for index, entry in zip(
            [*standalone, *joinable],
            encoded + self._joined_ids(list(joinable.values())),
        ):
            entries[index] = self._known[words[index]] = entry
        return entries

    def _joined_ids(self, words: list[str]) -> list[bytes]:
        """Concatenate words for faster tokenization, then split the ids back into words by byte offset."""
        lines = [
            "".join(words[start : start + _WORDS_PER_LINE])
            for start in range(0, len(words), _WORDS_PER_LINE)
        ]
        token_ids = np.fromiter(chain.from_iterable(self._ids(lines)), np.uint32)
        word_starts = arrays.lengths_to_offsets(
            pc.binary_length(pa.array(words, pa.string())).to_numpy()
        )
        token_counts = np.diff(
            np.searchsorted(
                arrays.lengths_to_offsets(self._token_bytes[token_ids]), word_starts
            )
        )
        return np.asarray(arrays.to_binary_array(token_ids, token_counts)).tolist()

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. A byte-level vocabulary uses one character per byte."""
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        byte_lengths |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        return np.array(
            [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TextEncoder:
    """Return the per-process encoder for a tokenizer's JSON definition, so that tasks share its word cache."""
    return TextEncoder(definition)


def _find_word_starts(texts: TextBatch) -> np.ndarray:
    """Split before each space or newline that follows a visible character, and around each text's separator."""
    data = texts.data
    is_word_start = np.zeros(len(data), bool)
    is_word_start[1:] = ((data[1:] == SPACE) | (data[1:] == ord("\n"))) & (
        data[:-1] > SPACE
    )
    after_multibyte = np.flatnonzero(is_word_start[2:] & (data[1:-1] > 127)) + 2
    suffixes = (
        data[after_multibyte - 2].astype(np.uint16) << 8 | data[after_multibyte - 1]
    )
    is_word_start[after_multibyte[np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)]] = False
    is_word_start[texts.offsets[:-1]] = is_word_start[texts.offsets[1:] - 1] = True
    return np.flatnonzero(is_word_start)
