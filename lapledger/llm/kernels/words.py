"""Vectorized word tokenization, and hashing of words and word n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lapledger.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    flatten_bytes,
    mix64,
    offsets_to_segment_ids,
    hash_spans,
    translate,
)

# Lookup tables marking the bytes that count as part of a word. Non-ASCII bytes always do.
NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
LETTERS_AND_DIGITS = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


class Words(NamedTuple):
    """A tokenized batch of texts. The words of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)


def split_words(texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> Words:
    """Split each text into words, defined as maximal runs of ``word_bytes``. ``texts`` must not contain nulls."""
    data, byte_offsets = flatten_bytes(texts)
    is_word_byte = translate(data, word_bytes).view(bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[byte_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return Words(
        data, byte_offsets, starts, ends - starts, np.searchsorted(starts, byte_offsets)
    )


class Ngrams(NamedTuple):
    """Word n-grams in position order, each with its hash, text index and the batch-wide index of its first word."""

    hashes: np.ndarray
    texts: np.ndarray
    firsts: np.ndarray


def ngrams(word_hashes: np.ndarray, offsets: np.ndarray, n: int) -> Ngrams:
    """Hash every sequence of ``n`` consecutive words that does not cross a text boundary."""
    n_windows = max(len(word_hashes) - n + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for i in range(n):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[i : i + n_windows]
    text_ids = offsets_to_segment_ids(offsets)
    starts = np.flatnonzero(text_ids[:n_windows] == text_ids[n - 1 :])
    return Ngrams(mix64(hashes[starts]), text_ids[starts], starts)
