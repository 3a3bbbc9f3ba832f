"""Classifies URLs with explicit rules, falling back to a tree of path templates learned from labelled pages.

Each host has a tree of path segments, with numbers and IDs replaced by placeholders. The tree is processed top-down:
branches whose bad-page rate does not differ significantly from their node's median are merged into ``*``, along with
their subtrees. The leaves are templates such as ``shop.example/*/tag/{n}``. A template is blocked if its bad-page rate,
smoothed towards its host's rate, is high enough. A few labels can thus classify all similar pages, even unfetched ones.

The tree is built from counts per host and path shape rather than individual pages, using only built-in functions.
"""

import string
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    percentile,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    translate,
    try_divide,
    when,
)

from lapledger.functions.sharing import evaluate_once
from lapledger.llm.rows import salted_lookup, store, make_unique_column_name

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UUID_OR_DIGEST_PATTERN = (
    r"(?i)\b(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}+)\b"
)

_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<[^<>]*+>|&#?\w++;"
# Keywords commonly found on spam pages.
_SPAM_WORD_PATTERN = r"\b(?:bets|casino|jackpot|payday loans?|pills|porn|viagra)\b"

_IS_UNFINISHED = "depth < size(shape.segments)"


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and scoring the template tree.

    A branch is kept separate if it has at least ``min_labels`` labels and differs from the median by more than
    ``min_z`` standard errors. Depth is unlimited unless ``max_depth`` is set, in which case everything after the first
    ``max_depth - 1`` segments is treated as one segment. A template's bad-page rate is smoothed towards its host's rate
    with ``prior_labels`` pseudo-counts, and the host's rate is smoothed towards the global rate in the same way.
    Templates with a smoothed rate of at least ``min_purity`` are blocked.
    """

    min_labels: int = 5
    min_z: float = 2.58
    max_depth: int | None = None
    prior_labels: float = 2.0
    min_purity: float = 0.7


def is_low_quality_page(html: Column) -> Column:
    """Return a noisy label flagging visible text with excess symbols or capitals, or a spam word. Null if null."""

    def is_low_quality(text: Column) -> Column:
        def char_ratio(char_class: str) -> Column:
            return length(regexp_replace(text, f"[^{char_class}]+", "")) / (
                length(text) + 1
            )

        return (
            (char_ratio("#*$%&|") > 0.05)
            | (char_ratio("A-Z") > 0.3)
            | lower(text).rlike(_SPAM_WORD_PATTERN)
        )

    return evaluate_once(regexp_replace(html, _MARKUP_PATTERN, " "), is_low_quality)


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Mapping[str, str] | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``template``, template ``purity``, ``rule`` and ``verdict``.

    ``is_bad`` is the page's label, or null if unlabelled. ``rules`` maps a host and path prefix, such as
    ``example.com/de/``, to ``allow`` or ``block``. A rule matches URLs with that path prefix on the host or any
    subdomain. The longest matching rule applies, with ties broken by rule order. If no rule matches, the template
    determines the verdict.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path
    continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Duplicate rows each count as a
    label. If there are no labels, all templates are allowed.
    URLs are never truncated, empty input gives empty output, and added columns overwrite any with the same name.
    """
    url = coalesce("url", lit(""))
    host = translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    path = regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    normalized_path = regexp_replace(
        regexp_replace(substr(path, lit(2)), _UUID_OR_DIGEST_PATTERN, "{id}"),
        "[0-9]+",
        "{n}",
    )
    shape = struct(
        host.alias("host"),
        split(normalized_path, "/", settings.max_depth or -1).alias("segments"),
    )

    leaves = store(
        pages.select(shape.alias("shape"), is_bad.alias("is_bad"))
        .groupBy("shape")
        .agg(
            count("*").alias("n_pages"),
            count("is_bad").alias("n_labels"),
            count_if("is_bad").alias("n_bad"),
        )
        .withColumns(
            {
                "leaf": monotonically_increasing_id(),
                "template": col("shape.host"),
                "depth": lit(0),
            }
        )
    )
    while not leaves.filter(_IS_UNFINISHED).isEmpty():
        leaves = _extend_templates(leaves, settings)

    join_key = make_unique_column_name(pages, "shape")
    count_col = make_unique_column_name(pages, "n_pages")
    scored_shapes = _with_purity(leaves, settings).withColumnsRenamed(
        {"shape": join_key, "n_pages": count_col}
    )
    parsed_pages = pages.withColumns(
        {join_key: shape, "host": host, "path": path}
    ).drop("template", "purity")
    matched_rule = _match_longest_rule(rules or {})
    template_verdict = when(col("purity") >= settings.min_purity, "block").otherwise(
        "allow"
    )
    return (
        salted_lookup(parsed_pages, scored_shapes, [join_key], count_col, col("url"))
        .withColumns(
            {
                "rule": matched_rule["rule"],
                "verdict": coalesce(matched_rule["verdict"], template_verdict),
            }
        )
        .drop(join_key, count_col)
    )


def _match_longest_rule(rules: Mapping[str, str]) -> Column:
    """Return the longest ``rule`` matching the ``host`` and ``path`` columns with its ``verdict``, or null."""
    if invalid_verdicts := set(rules.values()) - {"allow", "block"}:
        raise ValueError(f"A rule must allow or block, not {sorted(invalid_verdicts)}.")

    def match_rule(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        is_match = concat(lit("."), "host").endswith(f".{host.lower()}") & col(
            "path"
        ).startswith(slash + path)
        return when(
            is_match, struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
        )

    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    return coalesce(*map(match_rule, sorted(rules, key=len, reverse=True)), no_match)


def _aggregate_totals(df: DataFrame, *group_cols: str, prefix: str = "") -> DataFrame:
    sums = (F.sum(name).alias(prefix + name) for name in ("n_labels", "n_bad"))
    return store(
        df.groupBy(*group_cols).agg(*sums, count("*").alias(f"{prefix}n_leaves"))
    )


def _extend_templates(leaves: DataFrame, settings: TreeSettings) -> DataFrame:
    """Extend each leaf's ``template`` and ``depth`` to the next split, appending path segments or wildcards.

    Leaves share a template until a branch differs significantly from its siblings, so all levels down to that split
    are resolved at once. A path therefore takes one pass per split, regardless of its length.
    """
    segments = posexplode(
        F.slice("shape.segments", col("depth") + 1, size("shape.segments"))
    )
    exploded = (
        leaves.filter(_IS_UNFINISHED)
        .select("*", segments.alias("level", "segment"))
        .drop("shape")
    )
    node_key = ["template", "level"]
    branches = _aggregate_totals(exploded, *node_key, "segment")
    bad_rate = try_divide("n_bad", "n_labels")
    # The median is robust to outlier branches. Rounding bounds the number of distinct values held in memory.
    median_rate = percentile(F.round(bad_rate, 3), 0.5, col("n_labels")).alias(
        "typical"
    )
    nodes = store(
        branches.groupBy(*node_key).agg(median_rate, count("*").alias("n_branches"))
    )

    midpoint = (bad_rate + col("typical")) / 2
    is_significant = F.pow(bad_rate - col("typical"), 2) * col(
        "n_labels"
    ) > settings.min_z**2 * midpoint * (1 - midpoint)
    should_split = (
        (col("n_branches") > 1)
        & is_significant
        & (col("n_labels") >= settings.min_labels)
    )
    name = when((col("n_branches") == 1) | should_split, col("segment")).otherwise("*")
    named_branches = store(
        salted_lookup(branches, nodes, node_key, "n_branches", col("segment")).select(
            *node_key,
            "segment",
            "n_leaves",
            name.alias("name"),
            when(should_split, col("level")).alias("fork"),
        )
    )
    splits = store(
        named_branches.groupBy("template").agg(
            F.min("fork").alias("fork"), F.sum("n_leaves").alias("n_steps")
        )
    )
    named_segments = salted_lookup(
        exploded,
        named_branches.drop("fork"),
        [*node_key, "segment"],
        "n_leaves",
        col("leaf"),
    )
    paths = (
        salted_lookup(named_segments, splits, ["template"], "n_steps", col("leaf"))
        .filter("fork IS NULL OR level <= fork")
        .groupBy("leaf")
        .agg(sort_array(collect_list(struct("level", "name")))["name"].alias("names"))
    )
    depth = col("depth") + coalesce(array_size("names"), lit(0))
    extended = leaves.join(paths, "leaf", "left").withColumn(
        "template", concat_ws("/", "template", "names")
    )
    return store(extended.withColumn("depth", depth).drop("names"))


def _with_purity(leaves: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return each ``shape`` with its ``n_pages``, ``template`` and the template's smoothed bad-page rate."""

    def smooth_rate(prefix: str, prior: Column) -> Column:
        weight = settings.prior_labels
        return (col(f"{prefix}n_bad") + weight * prior) / (
            col(f"{prefix}n_labels") + weight
        )

    [(global_rate,)] = leaves.selectExpr(
        "try_divide(sum(n_bad), sum(n_labels))"
    ).collect()
    leaves = enriched = leaves.withColumn("host", col("shape.host"))
    for key in ("host", "template"):
        enriched = salted_lookup(
            enriched,
            _aggregate_totals(leaves, key, prefix=f"{key}_"),
            [key],
            f"{key}_n_leaves",
            col("shape"),
        )
    purity = smooth_rate("template_", smooth_rate("host_", lit(global_rate or 0.0)))
    return store(
        enriched.select("shape", "n_pages", "template", purity.alias("purity"))
    )
