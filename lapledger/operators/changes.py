"""Change detection between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one row per non-null ``key`` in either snapshot, with its new values and ``change`` type.

    The change type is ``inserted``, ``updated``, ``unchanged`` or ``deleted``. Deleted rows have null values.
    """
    values = struct(*(name for name in new_df.columns if name not in key))
    change_type = expr("""CASE WHEN _old IS NULL THEN 'inserted'
                WHEN _new IS NULL THEN 'deleted'
                WHEN _old = _new THEN 'unchanged'
                ELSE 'updated' END""")
    return (
        old_df.select(*key, values.alias("_old"))
        .join(new_df.select(*key, values.alias("_new")), list(key), "full")
        .select(*key, "_new.*", change_type.alias("change"))
    )
