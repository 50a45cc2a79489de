"""Vectorized tokenization of texts into words, terms and shingles.

Texts are split in Arrow and dictionary-encoded, so per-word operations run once per distinct word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quayside.llm.batches import lengths_to_offsets, sorted_distinct

_TERM_SEPARATOR_PATTERN = r"[^\pL\pN\pM]+"
# 2**64 divided by the golden ratio, an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts.

    Text ``i`` consists of ``vocabulary[ids[borders[i]:borders[i + 1]]]``.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    borders: np.ndarray

    def replaced_by(self, replacements: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Map each token to a list of numbers; return the flattened values and per-text offsets."""
        mapped = replacements.take(self.ids)
        return (
            mapped.flatten().to_numpy(),
            mapped.offsets.to_numpy().astype(np.int64)[self.borders],
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. Null texts produce no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    encoded = tokens.dictionary_encode()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets
    )


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric terms."""
    words = split_words(texts)
    vocabulary = pc.utf8_lower(words.vocabulary)
    needs_split = pc.invert(pc.utf8_is_alnum(vocabulary))
    normalized = pc.replace_substring_regex(
        vocabulary.filter(needs_split), _TERM_SEPARATOR_PATTERN, " "
    )
    terms = split_words(pc.replace_with_mask(vocabulary, needs_split, normalized))
    term_ids_by_word = pa.LargeListArray.from_arrays(terms.borders, terms.ids)
    return TokenizedTexts(terms.vocabulary, *words.replaced_by(term_ids_by_word))


def shingle_sets(texts: pa.Array, ngram_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's ASCII-lowercased word n-grams.

    A text with fewer than ``ngram_size`` words has one shingle, and a text with no words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.ids
    ]
    shingles = _hash_ngrams(word_hashes, ngram_size)
    for start, stop in pairwise(words.borders.tolist()):
        if stop - start >= ngram_size:
            yield sorted_distinct(shingles[start : stop - ngram_size + 1])
        else:
            yield _hash_ngrams(word_hashes[start:stop], max(stop - start, 1))


def _hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    ngram_hashes = np.zeros(max(len(word_hashes) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
        ngram_hashes *= np.uint64(_HASH_MULTIPLIER)
        ngram_hashes ^= ngram_hashes >> np.uint64(32)
    return ngram_hashes
