"""Loads an existing tokenizer's subword vocabulary as a unigram distribution."""

import os
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import sentencepiece

DEFAULT_FILE = "piece_bpe_32k.model"


class Vocabulary(NamedTuple):
    """Distinct UTF-8 subword ``pieces`` and their ``probabilities``. A leading space marks the start of a word."""

    pieces: list[bytes]
    probabilities: np.ndarray

    @classmethod
    def from_weights(cls, weights: Mapping[bytes, float]) -> "Vocabulary":
        """Build a vocabulary by normalizing positive ``weights``.

        Pieces that span words are dropped. Missing single bytes get the minimum weight so any text can be encoded.
        """
        valid_weights = {
            piece: weight
            for piece, weight in weights.items()
            if piece and b" " not in piece[1:]
        }
        min_weight = min(valid_weights.values(), default=1.0)
        all_weights = {
            **{bytes([byte]): min_weight for byte in range(256)},
            **valid_weights,
        }
        values = np.array(list(all_weights.values()), float)
        return cls(list(all_weights), values / values.sum())


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece model file, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``.

    Unigram model scores are log probabilities and are used directly. BPE model scores are integers that only rank the
    pieces, so they are converted to probabilities using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    special_piece_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_piece_checks)
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in ids])
    if (scores == scores.round()).all():
        scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
    weights = Counter()
    for piece_id, score in zip(ids, scores):
        weights[
            model.id_to_piece(piece_id)
            .replace("\N{LOWER ONE EIGHTH BLOCK}", " ")
            .encode()
        ] += np.exp(score)
    return Vocabulary.from_weights(weights)
