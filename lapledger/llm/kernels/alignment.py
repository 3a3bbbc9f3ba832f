"""Smith-Waterman local alignment of two sequences of words."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """The score of the best local alignment and its word span in the passage (end exclusive)."""

    score: int
    first_word: int
    end_word: int


def align(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment of two word hash arrays, breaking ties by earliest end, then shortest span.

    The matrix is filled row by row. The gap penalty is linear, so gaps along a row reduce to a cumulative maximum.
    Each cell packs its score into the high 32 bits and its alignment start into the low 32, which avoids a traceback.
    """
    score_unit = 1 << 32
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = initial_row * GAP * score_unit
    row, best = initial_row, Alignment(0, 0, 0)
    for word in item:
        cells = np.maximum(row + GAP * score_unit, initial_row)
        np.maximum(
            cells[1:],
            row[:-1]
            + np.where(passage == word, MATCH * score_unit, MISMATCH * score_unit),
            out=cells[1:],
        )
        row = np.maximum.accumulate(cells - gap_penalties) + gap_penalties
        end = int((row >> 32).argmax())
        score, start = divmod(int(row[end]), score_unit)
        if score > best.score:
            best = Alignment(score, start, end)
    return best
