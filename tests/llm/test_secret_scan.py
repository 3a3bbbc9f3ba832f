"""Test secret patterns against Python regexes, and randomness checks on random and non-random tokens. All credentials are fake."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from lapledger.llm.randomness import ALPHABETS, detect_encoding, randomness_p_value
from lapledger.llm.secret_scan import find_secrets
from tests.llm.corpus import (
    to_multiset,
    make_document,
    create_documents_df,
    make_documents,
    make_edge_case_documents,
    generate_text,
)

ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def reference_known_secrets(text):
    text = text or ""
    matches = [
        ("assign", match)
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 8
    ]
    matches += [
        ("access", match)
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    matches += [
        ("hex", match)
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return tuple(
        sorted(
            ((kind, *match.span()) for kind, match in matches),
            key=lambda secret: secret[1],
        )
    )


def random_token(seed, encoding, length):
    return "".join(
        random.Random(f"{seed} {encoding} {length}").choices(
            ALPHABETS[encoding], k=length
        )
    )


def test_known_secret_patterns_match_reference(spark):
    parts = [
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "ſecret",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
        "\U0001f511",
        "short",
    ]
    parts += [
        "made-up-value",
        "AKIA",
        "AKIAMADEUP12345",
        "6",
        "0123456789abcdef",
        "fedcba987654321",
        "secret=",
    ]
    rng = random.Random(0)
    rows = make_documents("".join(rng.choices(parts, k=60)) for _ in range(300))
    rows += [
        rows[0],
        make_document(None, rows[1][1]),
        make_document(2, "é token=made-up-value " * 5000),
        *make_edge_case_documents(),
    ]
    findings = find_secrets(create_documents_df(spark, rows)).collect()
    known_secrets = to_multiset(
        (
            row.doc_id,
            tuple(tuple(secret) for secret in row.secrets if secret.kind != "random"),
        )
        for row in findings
    )
    assert known_secrets == to_multiset(
        (row[0], reference_known_secrets(row[1])) for row in rows
    )
    assert {secret.kind for row in findings for secret in row.secrets} >= {
        "assign",
        "access",
        "hex",
    }


def test_detects_random_tokens_with_few_false_positives(spark):
    keys = [
        random_token(n, encoding, length)
        for n in range(20)
        for encoding in ALPHABETS
        for length in (24, 40, 88)
    ]
    vocabulary = "get set user account settings request handler factory internal server error page index report".split()
    non_secrets = [
        "0123456789ABCDEF0123456789ABCDEF",
        "AAAAAAAAAAAAAAAAAAAAAAA2",
        "123e4567-e89b-12d3-a456-426614174000",
    ]
    for n in range(200):
        words = random.Random(n).sample(vocabulary, 5)
        non_secrets += ["".join(map(str.title, words)), "-".join(words) + f"-{n}"]
        non_secrets += ["/".join(words).title(), "_".join(words)]
    rows = make_documents(
        f"é {token} {generate_text(token, 20)}" for token in keys + non_secrets
    )
    findings = {
        row.doc_id: row.secrets
        for row in find_secrets(create_documents_df(spark, rows)).collect()
        if row.secrets
    }

    assert sum(doc_id < len(keys) for doc_id in findings) >= 0.97 * len(keys)
    assert sum(doc_id >= len(keys) for doc_id in findings) <= 0.01 * len(non_secrets)
    assert all(
        [secret[1:] for secret in findings[n]] == [(2, 2 + len(key))]
        for n, key in enumerate(keys)
        if n in findings
    )


def test_p_values_are_calibrated_and_reject_non_random_tokens(spark):
    tokens = [
        (random_token(n, encoding, 48), encoding)
        for n in range(250)
        for encoding in ALPHABETS
    ]
    tokens_df = spark.createDataFrame(tokens, "token string, encoding string")
    p_value = randomness_p_value(col("token"), col("encoding"))
    detected_encoding = detect_encoding(col("token"))
    [(rejection_rate, encoding_accuracy)] = tokens_df.select(
        avg((p_value < 0.05).cast("int")),
        avg((detected_encoding == col("encoding")).cast("int")),
    ).collect()
    assert rejection_rate == pytest.approx(0.05, abs=0.02)
    assert encoding_accuracy > 0.9

    biased = "00f0ff0f0ff000ff" * 2
    alternating = "08192a3b4c5d6e7f" * 2
    ascending = "0123456789abcdef" * 2
    non_random_df = spark.createDataFrame(
        [(token, "hex") for token in (biased, alternating, ascending)], tokens_df.schema
    )
    assert non_random_df.select(F.max(p_value)).first()[0] < 1e-4
