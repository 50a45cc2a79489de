"""Encode texts to token ids, without truncation, using a ``tokenizers`` file."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quayside.llm.batches import lengths_to_offsets
from quayside.llm.words import split_words

_REMEMBERED_WORDS = 500_000
_WORDS_PER_CALL = 2000
_PROBE_TEXT = " It's 42,\tsee:  a b\r\n\nÉté\v.\f. Some WORDS, Mr. Zqxjv."
_TRAILING_PUNCTUATION = ".,"


class Encoder:
    """Tokenizer wrapper that encodes texts without adding special tokens.

    If whitespace only separates tokens, each distinct word is encoded once and cached, which is
    several times faster. If that changes the token ids of a probe text, as it does for tokenizers
    that preserve case or whitespace, the encoder falls back to encoding each text unmodified.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = self._tokenizer.get_vocab_size()
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))
        probe_ids, _ = self._encode_by_word(pa.array([_PROBE_TEXT]))
        self._encodes_by_word = probe_ids.tolist() == self._ids(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if self._encodes_by_word:
            return self._encode_by_word(texts)
        ids = [np.array(self._ids(text), np.uint32) for text in texts.to_pylist()]
        return np.concatenate(ids), lengths_to_offsets(
            [len(token_ids) for token_ids in ids]
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        normalized = split_words(_normalize_words(words.vocabulary.cast(pa.string())))
        ids, offsets = normalized.replaced_by(self._ids_of_words(normalized.vocabulary))
        return words.replaced_by(pa.LargeListArray.from_arrays(offsets, ids))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_of_words(self, vocabulary: pa.Array) -> pa.Array:
        """Look up each word's token ids in the LRU cache, encoding and caching any misses."""
        vocab_indices = (
            pc.index_in(self._known_words, vocabulary).fill_null(-1).to_numpy()
        )
        is_hit = vocab_indices >= 0
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[is_hit]] = np.flatnonzero(is_hit)
        is_miss = cache_indices < 0
        cache_indices[is_miss] = len(vocab_indices) + np.arange(is_miss.sum())
        misses = vocabulary.filter(is_miss).to_pylist()
        batches = (
            misses[i : i + _WORDS_PER_CALL]
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays(
            [self._known_ids, *map(self._encode_words, batches)]
        ).take(cache_indices)

        retained_indices = np.flatnonzero(~is_hit)[
            : max(_REMEMBERED_WORDS - len(vocabulary), 0)
        ]
        self._known_words = pa.concat_arrays(
            [vocabulary, self._known_words.take(retained_indices)]
        )
        self._known_ids = pa.concat_arrays(
            [ids, self._known_ids.take(retained_indices)]
        )
        return ids

    def _encode_words(self, words: list[str]) -> pa.Array:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(words)
        )
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), np.array(encoded.ids, np.uint32)
        )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Normalize ``Word,`` to ``word ,`` so that variants of an alphabetic word are encoded once."""
    stripped = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    normalized = pc.ascii_lower(words)
    for punctuation in _TRAILING_PUNCTUATION:
        normalized = pc.replace_substring(normalized, punctuation, f" {punctuation}")
    n_trailing = pc.subtract(pc.binary_length(words), pc.binary_length(stripped))
    can_normalize = pc.and_(pc.utf8_is_alpha(stripped), pc.less_equal(n_trailing, 1))
    return pc.if_else(can_normalize, normalized, words)
