"""Test the forward algorithm against brute-force enumeration, and document scores against a pure Python reference."""

import math
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from lapledger.llm.kernels.lattice import Lattice, PieceTrie
from lapledger.llm.likelihood import score_documents
from lapledger.llm.vocabulary import Vocabulary, read_vocabulary
from tests.llm.corpus import (
    create_documents_df,
    lower,
    make_documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)

TINY_VOCABULARY = Vocabulary.from_weights(
    {
        b" a": 9,
        b"ab": 7,
        b"ba": 5,
        b" aba": 4,
        b"bbb": 3,
        "éa".encode(): 2,
        b"a b": 50,
        b"a": 1,
    }
)


def enumerate_segmentations(data):
    """Return every segmentation of ``data`` under ``TINY_VOCABULARY``, each as a list of piece IDs."""
    if not data:
        return [[]]
    return [
        [piece_id, *rest]
        for piece_id, piece in enumerate(TINY_VOCABULARY.pieces)
        if data.startswith(piece)
        for rest in enumerate_segmentations(data[len(piece) :])
    ]


def brute_force_expectations(word_counts, probabilities):
    """Return the marginal probability of each word in ``word_counts`` and the expected count of each piece."""
    word_probs = {}
    expected_counts = np.zeros(len(probabilities))
    for word, count in word_counts.items():
        paths = enumerate_segmentations(f" {word}".encode())
        word_probs[word] = sum(probabilities[path].prod() for path in paths)
        for path in paths:
            np.add.at(
                expected_counts,
                path,
                count * probabilities[path].prod() / word_probs[word],
            )
    return word_probs, expected_counts


def reference_base_scores(rows, is_held_out):
    """Yield ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score)`` for each row."""
    tokenized_docs = [[*split_words(lower(row[1])), None] for row in rows]
    train_counts = Counter(
        token
        for row, tokens in zip(rows, tokenized_docs)
        if not is_held_out(row[0])
        for token in tokens
    )
    n_train_tokens = train_counts.total()
    for row, tokens in zip(rows, tokenized_docs):
        score = sum(
            math.log10(
                (train_counts[token] + 1) / (n_train_tokens + len(train_counts) + 1)
            )
            for token in tokens
        )
        yield row[0], is_held_out(row[0]), len(tokens), sum(
            token in train_counts for token in tokens
        ), n_train_tokens, score


def assert_same_scores(scored, expected):
    actual, expected = (
        sorted(rows, key=lambda row: repr(row[:5]))
        for rows in ([row[:6] for row in scored], expected)
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-10
    )


@settings(deadline=None, max_examples=50)
@given(st.lists(st.text("abé", min_size=1, max_size=7), min_size=1, max_size=6))
def test_lattice_sums_over_all_segmentations(words):
    words = Counter(words)
    lattice = Lattice(
        pa.array(list(words)),
        PieceTrie(TINY_VOCABULARY.pieces),
        np.log(TINY_VOCABULARY.probabilities),
    )
    word_probs, expected_counts = brute_force_expectations(
        words, TINY_VOCABULARY.probabilities
    )
    assert lattice.log_probabilities() == pytest.approx(
        np.log(list(word_probs.values()))
    )
    assert lattice.expected_counts(np.array(list(words.values()))) == pytest.approx(
        expected_counts
    )


def test_long_word_without_split_points_does_not_underflow():
    length = 100_000
    log_probs = np.log(TINY_VOCABULARY.probabilities)
    space_id, b_id, bbb_id = (
        TINY_VOCABULARY.pieces.index(piece) for piece in (b" ", b"b", b"bbb")
    )
    log_forward = [-math.inf, -math.inf, log_probs[space_id]]
    for _ in range(length):
        log_forward.append(
            np.logaddexp(
                log_forward[-1] + log_probs[b_id], log_forward[-3] + log_probs[bbb_id]
            )
        )
    lattice = Lattice(
        pa.array(["b" * length]), PieceTrie(TINY_VOCABULARY.pieces), log_probs
    )
    counts = lattice.expected_counts(np.ones(1))
    assert lattice.log_probabilities() == pytest.approx(log_forward[-1:])
    assert (counts[space_id], counts[b_id] + 3 * counts[bbb_id]) == pytest.approx(
        (1, length), rel=1e-5
    )


def test_training_pass_excludes_held_out_documents(spark):
    texts = ["aba AB abab", "ab bbbb", None, "éa aba"]
    _, expected_counts = brute_force_expectations(
        Counter("aba ab abab ab bbbb".split()), TINY_VOCABULARY.probabilities
    )
    eos_prob = (3 + 1) / (expected_counts.sum() + 3 + 2)
    trained_probs = (
        (expected_counts + 10 * TINY_VOCABULARY.probabilities)
        / (expected_counts.sum() + 10)
        * (1 - eos_prob)
    )
    word_probs, _ = brute_force_expectations(
        Counter("aba ab abab bbbb éa".split()), trained_probs
    )
    expected = [
        math.log10(
            eos_prob * math.prod(word_probs[word] for word in split_words(lower(text)))
        )
        for text in texts
    ]
    scored = score_documents(
        create_documents_df(spark, make_documents(texts)),
        TINY_VOCABULARY,
        col("doc_id") == 3,
        passes=1,
        prior_weight=10,
    )
    assert [row.score for row in scored.orderBy("doc_id").collect()] == pytest.approx(
        expected
    )


def test_scores_handle_edge_cases_and_are_independent_of_n_frequent_words(spark):
    rows = (
        make_documents([generate_text(n, 80).title() for n in range(60)])
        + make_edge_case_documents()
    )
    docs = create_documents_df(spark, rows)
    vocabulary = read_vocabulary()
    held_out = col("doc_id") % 3 == 0
    results = [
        score_documents(docs, vocabulary, held_out, n_frequent_words=n).collect()
        for n in (0, 500)
    ]
    for scored in results:
        assert_same_scores(
            scored,
            reference_base_scores(
                rows, lambda doc_id: doc_id is not None and doc_id % 3 == 0
            ),
        )
    assert sorted(row.score for row in results[0]) == pytest.approx(
        sorted(row.score for row in results[1])
    )
    assert all(-math.inf < row.score < 0 for row in results[0])


def test_default_vocabulary_scores_english_higher_without_training_data(spark):
    rows = make_documents(["the house is on the hill", "eht esuoh si no eht llih"])
    scored = (
        score_documents(create_documents_df(spark, rows), read_vocabulary(), lit(True))
        .orderBy("doc_id")
        .collect()
    )
    assert_same_scores(scored, reference_base_scores(rows, lambda _: True))
    assert scored[0].score > scored[1].score + 5


def test_reads_unigram_model_scores_as_log_probabilities(tmp_path):
    def encode_piece(piece, score, piece_type):
        """Serialize a piece in the SentencePiece protobuf wire format. Type 1 is NORMAL and type 2 is UNKNOWN."""
        piece_bytes = piece.encode()
        fields = struct.pack(
            f"<BB{len(piece_bytes)}sBfBB",
            0x0A,
            len(piece_bytes),
            piece_bytes,
            0x15,
            score,
            0x18,
            piece_type,
        )
        return bytes([0x0A, len(fields)]) + fields

    scores = {"\N{LOWER ONE EIGHTH BLOCK}a": -0.75, "ab": -1.5, "b": -4.25}
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(
        encode_piece("<unk>", 0, 2)
        + b"".join(encode_piece(*entry, 1) for entry in scores.items())
    )
    piece_probs = dict(zip(*read_vocabulary(str(model_path))))
    assert [
        math.log(piece_probs[piece] / piece_probs[b" a"]) for piece in (b"ab", b"b")
    ] == pytest.approx([-0.75, -3.5])
    assert b"<unk>" not in piece_probs and sum(piece_probs.values()) == pytest.approx(1)
