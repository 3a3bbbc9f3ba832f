"""Vectorized text metrics used by the quality rules."""

import numpy as np
import pyarrow as pa

from lapledger.llm.kernels.arrays import (
    mark_group_starts,
    mix64,
    offsets_to_segment_ids,
    sum_segments,
    hash_spans,
    translate,
)
from lapledger.llm.kernels.words import NOT_SPACE, Words, ngrams, split_words

REPEAT_WINDOW = 8

# Lookup tables of the bytes counted by each character metric. Bytes of the form 10xxxxxx are UTF-8 continuation bytes.
_BYTE_CLASS_TABLES = {
    "word_chars": bytes(NOT_SPACE[byte] and byte >> 6 != 0b10 for byte in range(256)),
    "n_symbols": bytes(byte in b"#*$%&|<>" for byte in range(256)),
    "n_letters": bytes(
        byte >> 6 == 0b11 or bytes([byte]).isalpha() for byte in range(256)
    ),
    "n_capitals": bytes(bytes([byte]).isupper() for byte in range(256)),
}

TEXT_METRICS = (
    "n_words",
    *_BYTE_CLASS_TABLES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echo_words",
)


def compute_text_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute all ``TEXT_METRICS`` for each text."""
    words = split_words(texts)
    hashes = words.hashes()
    char_counts = {
        name: sum_segments(translate(words.data, table), words.byte_offsets)
        for name, table in _BYTE_CLASS_TABLES.items()
    }
    n_lines, n_distinct_lines = _count_lines(words)
    return {
        "n_words": np.diff(words.offsets),
        **char_counts,
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeat_words(hashes, words.offsets),
        "n_echo_words": sum_segments(
            ~mark_group_starts(hashes, offsets_to_segment_ids(words.offsets)),
            words.offsets,
        ),
    }


def _count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    newlines = np.flatnonzero(words.data == ord("\n"))
    starts = np.sort(np.concatenate([words.byte_offsets[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([words.byte_offsets[1:], newlines]))
    has_word = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_word], ends[has_word]
    rows = np.searchsorted(words.byte_offsets, starts, "right") - 1
    _, distinct = np.unique(
        hash_spans(words.data, starts, ends - starts) + mix64(mix64(rows)),
        return_index=True,
    )
    n_texts = len(words.offsets) - 1
    return np.bincount(rows, minlength=n_texts), np.bincount(
        rows[distinct], minlength=n_texts
    )


def _count_repeat_words(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the words in each text covered by a ``REPEAT_WINDOW``-gram that occurs more than once in that text."""
    windows = ngrams(hashes, offsets, REPEAT_WINDOW)
    keys = windows.hashes + windows.texts.astype(np.uint64)
    order = np.argsort(keys)
    is_duplicate = ~mark_group_starts(keys[order])
    is_duplicate[:-1] |= is_duplicate[1:]
    starts = windows.firsts[order[is_duplicate]]
    is_covered = np.zeros(len(hashes), bool)
    for i in range(REPEAT_WINDOW):
        is_covered[starts + i] = True
    return sum_segments(is_covered, offsets)
