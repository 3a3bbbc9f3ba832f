"""Pairwise operations within groups. Pairs are generated only when they are the required output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from lapledger.operators.groups import Groups, apply_per_group, with_group_aggregates
from lapledger.operators.joins import sort_merge_join, lookup
from lapledger.operators.ordered import order_by_number, with_cumulative_sums
from lapledger.operators.picks import first_per_key
from lapledger.workspace import materialize


def count_concordant(
    rows: DataFrame, groups: Groups, rank_col: str, value_col: str, slice_width: int
) -> DataFrame:
    """Return ``n_pairs``, ``n_concordant`` and ``n_discordant`` for each group with at least two rows.

    A pair is concordant if ``rank_col`` and ``value_col`` order it the same way, and discordant if they order it in
    opposite ways. Both columns must be non-null integers, and ranks must be non-negative.

    Two distinct ranks have exactly one most significant differing bit. Each row is therefore exploded once per bit,
    grouped by its higher bits and flagged *low* or *high*. Cumulative counts ordered by ``value_col`` then cover all
    low-high pairs in that subgroup at once. The cost is the row count times the bit length of the maximum rank.
    """
    rows_with_stats = with_group_aggregates(
        rows.select(*groups.key, rank_col, value_col),
        groups,
        n_rows=count("*"),
        top_rank=F.max(rank_col),
    )
    rank_bits = (
        rows_with_stats.filter("n_rows > 1")
        .withColumn("digit", expr("explode(sequence(0, length(bin(top_rank)) - 1))"))
        .selectExpr(
            *groups.key,
            "n_rows",
            value_col,
            "digit",
            f"shiftright({rank_col}, digit + 1) AS higher_digits",
            f"getbit({rank_col}, digit) AS high",
            f"1 - getbit({rank_col}, digit) AS low",
        )
    )
    ordering = order_by_number(
        groups.divided_by("digit", "higher_digits"), value_col, slice_width
    )
    return (
        with_cumulative_sums(rank_bits, ordering, low_below="low", high_below="high")
        .groupBy(*groups.key)
        .agg(
            expr("max(n_rows * (n_rows - 1) DIV 2) AS n_pairs"),
            expr("sum(high * low_below) AS n_concordant"),
            expr("sum(low * high_below) AS n_discordant"),
        )
    )


def generate_pairs_per_group(
    rows: DataFrame, key: Sequence[str], member_col: str, hand_rows: int = 500
) -> DataFrame:
    """Return each pair of rows sharing a ``key`` as structs ``a`` and ``b``, with the smaller ``member_col`` in ``a``.

    Use this when the output needs the pairs themselves. Large groups are salted into buckets of about ``hand_rows``
    rows. Each pair of buckets has its own join key, which spreads the self-join across tasks.
    """
    record = struct(*(name for name in rows.columns if name not in key))
    bucket_counts = (
        rows.groupBy(*key)
        .agg(ceil(count("*") / hand_rows).alias("_hands"))
        .filter("_hands > 1")
    )
    n_buckets = coalesce("_hands", lit(1))
    salt = pmod(xxhash64(member_col), n_buckets)
    all_salts = explode(sequence(lit(0), n_buckets - 1))

    rows_with_counts = lookup(rows, bucket_counts, key)
    left = rows_with_counts.select(
        *key, record.alias("a"), salt.alias("_hand_a"), all_salts.alias("_hand_b")
    )
    right = rows_with_counts.select(
        *key, record.alias("b"), salt.alias("_hand_b"), all_salts.alias("_hand_a")
    )
    pairs = sort_merge_join(left, right, [*key, "_hand_a", "_hand_b"])
    return pairs.filter(f"a.{member_col} < b.{member_col}").select(*key, "a", "b")


def deduplicate_groups_by_members(
    rows: DataFrame, key: Sequence[str], member_col: str
) -> DataFrame:
    """Deduplicate small groups with identical members, returning ``key`` and ``member_col``. ``rows`` must be distinct.

    The set of co-occurring member pairs is unchanged. All hot groups are kept, to avoid collecting their members in a
    single task.
    """

    def deduplicate(subset: DataFrame, groups: Groups) -> DataFrame:
        if groups.hot:
            return subset
        member_lists = subset.groupBy(*key).agg(
            sort_array(collect_list(member_col)).alias("_roster")
        )
        return first_per_key(member_lists, ["_roster"], key).select(
            *key, explode("_roster").alias(member_col)
        )

    return apply_per_group(rows.select(*key, member_col), key, deduplicate)


def _index_members(rows: DataFrame, key: Sequence[str], member_col: str) -> DataFrame:
    """Return each member's largest group (``_home``, ``_home_size``) and an ID (``_number``) clustered by that group."""
    memberships = with_group_aggregates(
        rows, Groups(key), _home_size=count("*")
    ).withColumn("_home", struct(*key))
    largest_groups = (
        memberships.groupBy(member_col)
        .agg(expr("max(struct(_home_size, _home)) AS _largest"))
        .select(member_col, "_largest.*")
    )
    return materialize(
        largest_groups.orderBy("_home", member_col).withColumn(
            "_number", monotonically_increasing_id()
        )
    )


def count_cooccurring_members(
    rows: DataFrame, key: Sequence[str], member_col: str
) -> DataFrame:
    """Count the other members that share a ``key`` with each member, as ``n_companions``. ``rows`` must be distinct.

    The count is the other members of its largest group plus those it co-occurs with only in other groups, so a single
    very large group only needs a row count. For the remaining groups, membership is encoded as a few 64-bit masks,
    which are combined per member with a bitwise OR.
    """
    members = _index_members(rows, key, member_col)
    memberships = lookup(rows, members, [member_col])
    group_masks = memberships.groupBy(*key, expr("_number DIV 64 AS _word")).agg(
        expr("bit_or(shiftleft(1L, int(_number % 64))) AS _mask")
    )
    other_group_masks = (
        sort_merge_join(
            memberships.filter(struct(*key) != col("_home")), group_masks, key
        )
        .groupBy(member_col, *(f"_home.{name}" for name in key), "_word")
        .agg(expr("bit_or(_mask) AS _met"))
    )
    additional_counts = lookup(
        other_group_masks, group_masks, [*key, "_word"]
    ).selectExpr(member_col, "bit_count(_met & ~coalesce(_mask, 0)) AS _n")
    counts = members.selectExpr(member_col, "_home_size - 1 AS _n").unionByName(
        additional_counts
    )
    return counts.groupBy(member_col).agg(expr("sum(_n) AS n_companions"))
