"""Detects credentials in text using three known patterns and a randomness test on all other long tokens.

Keys are random, whereas identifiers, paths and slugs have structure that statistical tests can detect (see
``randomness_p_value``). Because millions of tokens are tested, the Benjamini-Hochberg procedure sets the cutoff. It
controls the false discovery rate (FDR): the expected fraction of tokens dismissed as structured that are actually
random. The procedure runs separately for each encoding and length band, so it dismisses tokens readily where most are
ordinary and rarely where most are keys. The target FDR decreases with length, since long structured tokens fail the
tests clearly.

Only built-in functions are used, and no token is written to intermediate storage.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    desc,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log10,
    log2,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lapledger.functions.sharing import evaluate_once
from lapledger.llm.randomness import detect_encoding, randomness_p_value
from lapledger.llm.rows import attach, row_key, store, text


class _SecretPattern(NamedTuple):
    """A pattern reported when ``group`` has at least ``min_length`` characters. Shorter matches still consume text."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 0


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_KNOWN_PATTERNS = (
    _SecretPattern("assign", _ASSIGNMENT_PATTERN, group=2, min_length=8),
    _SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    _SecretPattern("hex", "[0-9a-f]{32,}"),
)
KNOWN_KINDS = tuple(pattern.kind for pattern in _KNOWN_PATTERNS)
RANDOM_KIND = "random"

# P-values are binned on a log scale with this many steps per power of ten, capped at _MAX_STEP.
_STEPS_PER_DECADE = 8
_MAX_STEP = 160


def find_secrets(docs: DataFrame, min_length: int = 20, fdr: float = 0.05) -> DataFrame:
    """Add ``secrets``: each secret's ``kind``, ``start`` and exclusive ``end``, sorted by start and then kind.

    Offsets are in code points. Matches of the same kind are leftmost and non-overlapping. In order, the kinds are:

    - ``assign``: a password, secret, token or API key assigned a value of 8 or more characters. The span includes the
      name.
    - ``access``: a cloud access key ID of 16 or more characters.
    - ``hex``: 32 or more lowercase hexadecimal digits.
    - ``random``: any other token of at least ``min_length`` characters that passes the randomness test. ``fdr`` is the
      false discovery rate at that minimum length: the tolerated fraction of dismissed tokens that are actually random.

    Null and empty texts have no secrets. Duplicate rows get the same results, and each distinct token counts once
    towards the cutoffs.
    Texts are never truncated, empty input gives empty output, and added columns overwrite any with the same name.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2.")
    patterns = (
        *_KNOWN_PATTERNS,
        _SecretPattern(RANDOM_KIND, f"[A-Za-z0-9+/_-]{{{min_length},}}"),
    )
    matches = store(_find_matches(docs, patterns))
    is_known = col("kind_no") < len(_KNOWN_PATTERNS)
    tokens = matches.filter(~is_known)
    # Safe to broadcast: there is one cutoff per encoding and length band, so a few hundred rows at most.
    with_cutoffs = tokens.join(
        broadcast(_compute_cutoffs(tokens, fdr, min_length)),
        ["encoding", "band"],
        "left",
    )
    findings = matches.filter(is_known).unionByName(
        with_cutoffs.filter("cutoff IS NULL OR step < cutoff").drop("cutoff")
    )

    max_known_end = F.max(when(is_known, col("end"))).over(
        Window.partitionBy("row_key").orderBy("start")
    )
    kinds = lit([pattern.kind for pattern in patterns])
    sorted_spans = transform(
        array_sort(collect_list(struct("start", "kind_no", "end"))),
        lambda span: struct(
            kinds[span.kind_no].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    secrets = (
        findings.withColumn(
            "is_new", is_known | (col("end") > coalesce(max_known_end, lit(0)))
        )
        .filter("is_new")
        .groupBy("row_key")
        .agg(sorted_spans.alias("secrets"))
    )
    return attach(docs, secrets).withColumn("secrets", coalesce("secrets", array()))


def _find_matches(docs: DataFrame, patterns: tuple[_SecretPattern, ...]) -> DataFrame:
    """Return each match's span, plus the ``encoding``, length ``band`` and p-value ``step`` of candidate tokens."""

    def extract_matches(kind_no: int, pattern: _SecretPattern) -> Column:
        def to_match_struct(match: Column, gap: Column) -> Column:
            meets_min_length = (
                F.length(regexp_extract(match, pattern.regex, pattern.group))
                >= pattern.min_length
            )
            fields = {
                "kind_no": lit(kind_no),
                "match": match,
                "gap": F.length(gap),
                "counts": meets_min_length,
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        def with_gaps(matches: Column) -> Column:
            gaps = F.slice(split("text", pattern.regex), 1, size(matches))
            return when(
                size(matches) > 0, zip_with(matches, gaps, to_match_struct)
            ).otherwise(array())

        return evaluate_once(
            regexp_extract_all("text", lit(pattern.regex), 0), with_gaps
        )

    all_matches = concat(
        *(extract_matches(kind_no, pattern) for kind_no, pattern in enumerate(patterns))
    )
    match, length = col("match"), col("length")
    p_value = greatest(
        randomness_p_value(match, col("encoding")),
        lit(10 ** (-_MAX_STEP / _STEPS_PER_DECADE)),
    )
    # Regex extraction returns no offsets, so derive them from a running sum of match and preceding gap lengths.
    end = F.sum(col("gap") + length).over(
        Window.partitionBy("row_key", "kind_no").orderBy("match_no")
    )
    return (
        docs.select(row_key(), text())
        .select("row_key", posexplode(all_matches).alias("match_no", "found"))
        .select("row_key", "match_no", "found.*")
        .withColumn("length", F.length(match))
        .withColumn(
            "encoding",
            when(col("kind_no") == len(_KNOWN_PATTERNS), detect_encoding(match)),
        )
        .withColumns(
            {
                "token_hash": when(isnotnull("encoding"), xxhash64(match)),
                "band": floor(2 * log2(length)),
                "step": when(
                    isnotnull("encoding"), floor(-_STEPS_PER_DECADE * log10(p_value))
                ),
            }
        )
        .drop("match")
        .distinct()
        .withColumns({"start": end - length, "end": end})
        .filter(
            col("counts")
            & ((col("kind_no") < len(_KNOWN_PATTERNS)) | isnotnull("encoding"))
        )
        .select(
            "row_key",
            "kind_no",
            "start",
            "end",
            "encoding",
            "band",
            "step",
            "token_hash",
        )
    )


def _compute_cutoffs(tokens: DataFrame, fdr: float, min_length: int) -> DataFrame:
    """Find the lowest step that dismisses a token per ``encoding`` and ``band``, using a histogram to avoid a sort."""
    stratum = Window.partitionBy("encoding", "band")
    dismissed_fraction = F.sum("n_tokens").over(stratum.orderBy(desc("step"))) / F.sum(
        "n_tokens"
    ).over(stratum)
    alpha = fdr * least(min_length / F.pow(2, col("band") / 2), lit(1.0))
    return (
        tokens.groupBy("encoding", "band", "step")
        .agg(count_distinct("token_hash").alias("n_tokens"))
        .withColumn(
            "holds",
            F.pow(10, -col("step") / _STEPS_PER_DECADE) <= alpha * dismissed_fraction,
        )
        .groupBy("encoding", "band")
        .agg(F.min(when(col("holds"), col("step"))).alias("cutoff"))
    )
