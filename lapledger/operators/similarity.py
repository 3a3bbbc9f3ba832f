"""An exact edit-distance join that uses signature blocking to avoid a cross join.

Each candidate is split into six segments. Two edits affect at most two segments, so any query within distance 2
contains the other four unchanged and at nearly the same offsets. Each choice of two segments to omit produces a
signature, and only queries and candidates that share a signature are compared. The number of signatures is independent
of string length.
"""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, levenshtein, lit, xxhash64

from lapledger.operators.joins import sort_merge_join
from lapledger.operators.picks import first_per_key

MAX_EDITS = 2
_N_SEGMENTS = 6

# Each layout holds the indices of the two omitted segments, then their length differences (query minus candidate).
_CANDIDATE_LAYOUTS = [
    (first, second, 0, 0) for first, second in combinations(range(_N_SEGMENTS), 2)
]
# For adjacent segments, only the total length difference matters. This also covers two edits within one segment.
_QUERY_LAYOUTS = [
    (first, second, *length_deltas)
    for first, second in combinations(range(_N_SEGMENTS), 2)
    for length_deltas in (
        product(range(-2, 3), [0])
        if second == first + 1
        else product(range(-1, 2), repeat=2)
    )
]


def _generate_signatures(
    rows: DataFrame,
    group_cols: Sequence[str],
    text_col: str,
    layouts: Sequence[tuple[int, ...]],
) -> DataFrame:
    def segment_offset(segment: str) -> str:
        return f"int(_length * ({segment}) DIV {_N_SEGMENTS})"

    prefix = f"left({text_col}, {segment_offset('_first')})"
    middle = f"substr({text_col}, {segment_offset('_first + 1')} + _first_growth + 1, {segment_offset('_second')} - {segment_offset('_first + 1')})"
    suffix = f"right({text_col}, _length - {segment_offset('_second + 1')})"
    layouts_sql = ", ".join(f"struct{layout}" for layout in layouts)
    return (
        rows.selectExpr(
            "*",
            f"inline(array({layouts_sql})) AS (_first, _second, _first_growth, _second_growth)",
        )
        .selectExpr(
            "*", f"length({text_col}) - _first_growth - _second_growth AS _length"
        )
        .filter("_length > 0")
        .select(
            *rows.columns,
            xxhash64(
                *group_cols,
                "_length",
                "_first",
                "_second",
                *map(expr, (prefix, middle, suffix)),
            ).alias("_signature"),
        )
    )


def find_nearest_within_two_edits(
    queries: DataFrame,
    candidates: DataFrame,
    group_cols: Sequence[str],
    text_col: str,
    label_col: str,
) -> DataFrame:
    """For each distinct non-empty query, return ``label_col`` and ``distance`` for the nearest candidate in its group.

    Both inputs must contain ``group_cols`` and ``text_col``. Ties are broken by the smallest label. Queries with no
    candidate within two insertions, deletions or substitutions are dropped.
    """
    key = [*group_cols, text_col]
    distinct_candidates = (
        candidates.filter(col(text_col) != "")
        .groupBy(*key)
        .agg(F.min(label_col).alias(label_col))
    )
    distinct_queries = queries.filter(col(text_col) != "").select(*key).distinct()

    exact_matches = distinct_queries.join(distinct_candidates, key).withColumn(
        "distance", lit(0)
    )
    query_signatures = _generate_signatures(
        distinct_queries.join(distinct_candidates, key, "anti"),
        group_cols,
        text_col,
        _QUERY_LAYOUTS,
    )
    candidate_signatures = _generate_signatures(
        distinct_candidates, group_cols, text_col, _CANDIDATE_LAYOUTS
    ).withColumnRenamed(text_col, "_candidate")
    fuzzy_matches = (
        sort_merge_join(
            query_signatures, candidate_signatures, ["_signature", *group_cols]
        )
        .select(
            *key,
            label_col,
            levenshtein(text_col, "_candidate", MAX_EDITS).alias("distance"),
        )
        .filter("distance >= 0")
    )
    return exact_matches.unionByName(
        first_per_key(fuzzy_matches, key, ["distance", label_col])
    )
