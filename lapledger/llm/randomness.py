"""Column expressions that test whether a token looks uniformly random over its encoding's alphabet."""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    array_sort,
    cbrt,
    coalesce,
    concat,
    create_map,
    exp,
    length,
    lit,
    octet_length,
    position,
    replace,
    size,
    split,
    sqrt,
    transform,
    translate,
    try_divide,
    when,
    zip_with,
)

from lapledger.functions.sharing import evaluate_once

# Alphabets commonly used to encode secret keys, ordered from smallest to largest.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}

# Per-symbol counts are too sparse for short tokens, so uniformity is also tested over these character classes.
_CHARACTER_CLASSES = (
    digits + "+/-_",
    ascii_uppercase,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
)

# Polynomial approximation of the complementary error function, from Abramowitz and Stegun, formula 7.1.26.
_ERFC_SCALE = 0.3275911
_ERFC_COEFFICIENTS = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def detect_encoding(token: Column) -> Column:
    """Return the name of the smallest alphabet that contains every character of ``token``.

    Returns null if no alphabet matches, or if the token is a plain word or number.
    """
    is_plain = token.rlike("^(?:[0-9+/_-]*+|[A-Z]?[a-z+/_-]*+|[A-Z+/_-]*+)$")
    matches = (
        when(translate(token, alphabet, "") == "", name)
        for name, alphabet in ALPHABETS.items()
    )
    return when(~is_plain, coalesce(*matches))


def randomness_p_value(token: Column, encoding: Column) -> Column:
    """Return a p-value for the randomness of ``token``: uniform for random tokens, and near 0 for structured ones.

    Combines two chi-squared uniformity tests, a runs test and a serial correlation test using Simes' method, which
    remains valid even though the tests are dependent.
    """
    alphabet = create_map(
        *(lit(text) for entry in ALPHABETS.items() for text in entry)
    )[encoding]

    def compute_p_values(symbols: Column) -> Column:
        midpoint = (octet_length(symbols) + 1) / 2
        centered = transform(
            split(token, ""), lambda symbol: position(symbol, symbols) - midpoint
        )
        products = evaluate_once(centered, _multiply_adjacent)
        sequence_p_values = evaluate_once(
            products,
            lambda arr: array(
                _runs_test_p_value(arr), _serial_correlation_p_value(arr, symbols)
            ),
        )
        return concat(
            array(
                _symbol_uniformity_p_value(token, symbols),
                _class_uniformity_p_value(token, symbols),
            ),
            sequence_p_values,
        )

    sorted_p_values = array_sort(evaluate_once(alphabet, compute_p_values))
    return array_min(
        transform(sorted_p_values, lambda p_value, rank: p_value * 4 / (rank + 1))
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _normal_upper_tail(z: Column) -> Column:
    """Return the probability that a standard normal variable exceeds ``z``."""

    def compute_upper_tail(value: Column) -> Column:
        t = 1 / (1 + _ERFC_SCALE / math.sqrt(2) * F.abs(value))
        polynomial = sum(
            coefficient * F.pow(t, power)
            for power, coefficient in enumerate(_ERFC_COEFFICIENTS, 1)
        )
        tail_probability = polynomial * exp(-value * value / 2) / 2
        return when(value >= 0, tail_probability).otherwise(1 - tail_probability)

    return evaluate_once(z, compute_upper_tail)


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared upper-tail probability with the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * dof)
    return _normal_upper_tail((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))


def _symbol_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    n = octet_length(token)
    alphabet_size = octet_length(alphabet)
    squared_counts = transform(
        split(alphabet, ""),
        lambda symbol: F.pow(n - octet_length(replace(token, symbol)), 2),
    )
    return _chi_squared_tail(
        _array_sum(squared_counts) * alphabet_size / n - n, alphabet_size - 1
    )


def _class_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    def fraction(text: Column, char_class: str) -> Column:
        return 1 - octet_length(translate(text, char_class, "")) / octet_length(text)

    terms = array_compact(
        array(
            *(
                try_divide(
                    F.pow(fraction(token, c) - fraction(alphabet, c), 2),
                    fraction(alphabet, c),
                )
                for c in _CHARACTER_CLASSES
            )
        )
    )
    return evaluate_once(
        terms,
        lambda arr: _chi_squared_tail(
            octet_length(token) * _array_sum(arr), size(arr) - 1
        ),
    )


def _multiply_adjacent(values: Column) -> Column:
    n_pairs = size(values) - 1
    return zip_with(
        F.slice(values, 1, n_pairs),
        F.slice(values, 2, n_pairs),
        lambda left, right: left * right,
    )


def _runs_test_p_value(products: Column) -> Column:
    """Return the two-sided p-value of a runs test.

    A run ends where adjacent symbols fall in different halves of the alphabet, which has probability 1/2 in a random
    token.
    """
    n_sign_changes = size(F.filter(products, lambda product: product < 0))
    return 2 * _normal_upper_tail(
        F.abs(2 * n_sign_changes - size(products)) / sqrt(size(products))
    )


def _serial_correlation_p_value(products: Column, alphabet: Column) -> Column:
    variance = (F.pow(length(alphabet), 2) - 1) / 12
    return 2 * _normal_upper_tail(
        F.abs(_array_sum(products)) / variance / sqrt(size(products))
    )
