"""Equi-joins that handle data skew by salting the join key.

Adaptive query execution cannot split a skewed full outer join or a join directly against an
aggregate, and reconciliation relies on both. Here the rows of a skewed key are spread across
salt buckets and the matching rows on the other side are replicated to every bucket. A plain
Spark join is used if there are no skewed keys, or if the right side is small enough for Spark
to broadcast it and avoid the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.operators.skew import (
    HeavyKeys,
    find_skewed_keys_per_table,
    find_skewed_keys,
    row_salt,
)
from fleetledger.session import can_broadcast

_LEFT_SLICE = "_left_slice"
_RIGHT_SLICE = "_right_slice"
_LEFT_COPIED = "_left_copied"
_RIGHT_COPIED = "_right_copied"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that has at most a few rows per key.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. Pass ``heavy`` when the skewed keys
    of ``df`` are already known, or are cheaper to detect on its source table.
    """
    keys = _validate_join_keys(
        df, lookup_df, on, how, allowed=("left", "inner", "semi", "anti")
    )
    if heavy is None:
        heavy = find_skewed_keys(df, *keys)
    if can_broadcast(lookup_df) or not heavy:
        return join_using(df, lookup_df, keys, how, null_safe=null_safe)
    num_buckets = heavy.slices(keys)
    salted_df = df.withColumn(_LEFT_SLICE, _assign_salt(num_buckets))
    replicated_df = lookup_df.withColumn(_LEFT_SLICE, _explode_salts(num_buckets))
    joined_df = join_using(
        salted_df, replicated_df, [*keys, _LEFT_SLICE], how, null_safe=null_safe
    )
    return joined_df.drop(_LEFT_SLICE)


def flag_members(
    df: DataFrame,
    members_df: DataFrame,
    on: str,
    flag_col: str,
    *,
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """Add ``flag_col``, true if the value of ``on`` occurs in the single-column ``members_df``."""
    lookup_df = members_df.toDF(on).distinct().withColumn(flag_col, F.lit(True))
    return lookup_join(df, lookup_df, on, heavy=heavy).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    heavy: Sequence[HeavyKeys] | None = None,
) -> DataFrame:
    """Perform an ``inner``, ``left`` or ``full`` join in which either side may be skewed.

    A key with m salt buckets on the left and n on the right is joined in m x n bucket
    combinations, and each pair of its rows matches in exactly one. Pass both sides' skewed
    keys as ``heavy`` if they are already known.
    """
    keys = _validate_join_keys(left, right, on, how, allowed=("inner", "left", "full"))
    left_skew, right_skew = heavy or find_skewed_keys_per_table(
        left.select(keys), right.select(keys)
    )
    if (how != "full" and can_broadcast(right)) or not (left_skew or right_skew):
        return join_using(left, right, keys, how, null_safe=null_safe)

    def flag_for_replication(
        df: DataFrame,
        other_df: DataFrame,
        other_skew: HeavyKeys,
        flag_col: str,
        keep_unmatched: bool,
    ) -> DataFrame:
        if not (keep_unmatched and other_skew):
            return df.withColumn(flag_col, other_skew.holds(keys))
        # Unmatched rows must not be replicated, or the outer join would emit every replica.
        # At most one row per skewed key is broadcast.
        other_keys_df = other_df.where(other_skew.holds(keys)).select(keys).distinct()
        lookup_df = F.broadcast(other_keys_df.withColumn(flag_col, F.lit(True)))
        flagged_df = join_using(df, lookup_df, keys, "left", null_safe=null_safe)
        return flagged_df.withColumn(flag_col, F.col(flag_col).isNotNull())

    def explode_if_flagged(flag_col: str, other_skew: HeavyKeys) -> Column:
        return _explode_salts(
            F.when(F.col(flag_col), other_skew.slices(keys)).otherwise(1)
        )

    salted_left = (
        flag_for_replication(left, right, right_skew, _LEFT_COPIED, how != "inner")
        .withColumn(_LEFT_SLICE, _assign_salt(left_skew.slices(keys)))
        .withColumn(_RIGHT_SLICE, explode_if_flagged(_LEFT_COPIED, right_skew))
    )
    salted_right = (
        flag_for_replication(right, left, left_skew, _RIGHT_COPIED, how == "full")
        .withColumn(_RIGHT_SLICE, _assign_salt(right_skew.slices(keys)))
        .withColumn(_LEFT_SLICE, explode_if_flagged(_RIGHT_COPIED, left_skew))
    )
    salted_keys = [*keys, _LEFT_SLICE, _RIGHT_SLICE]
    joined_df = join_using(
        salted_left, salted_right, salted_keys, how, null_safe=null_safe
    )
    is_matched = F.col(_LEFT_COPIED).isNotNull() & F.col(_RIGHT_COPIED).isNotNull()
    not_replicated = ~F.coalesce(_LEFT_COPIED, _RIGHT_COPIED)
    return joined_df.where(is_matched | not_replicated).drop(
        _LEFT_SLICE, _RIGHT_SLICE, _LEFT_COPIED, _RIGHT_COPIED
    )


def skew_full_join_sql(
    left: str, right: str, key: str, heavy: Sequence[HeavyKeys]
) -> str:
    """Build the SQL for a full outer :func:`skew_join` of two relations, for use in a view.

    Both sides' skewed keys (``heavy``) are inlined in the query. Whether such a key has matches
    is checked on every read, so a stale list affects load balancing but not the result.
    """
    if not any(heavy):
        return f"SELECT * FROM {left} FULL JOIN {right} USING ({key})"
    num_buckets_sql = {
        side: skew.slices_sql([key]) for side, skew in zip(("left", "right"), heavy)
    }

    def build_salted_sql(relation: str, side: str, other_side: str) -> str:
        return f"""
            SELECT /*+ BROADCAST(paired) */ side.*, _key IS NOT NULL AS _{side}_copied,
                   int(pmod(xxhash64(side.*, spark_partition_id()), {num_buckets_sql[side]})) AS _{side}_slice,
                   explode(sequence(0, nvl2(_key, {num_buckets_sql[other_side]} - 1, 0))) AS _{other_side}_slice
            FROM {relation} side LEFT JOIN paired ON {key} = _key
        """

    return f"""
        WITH paired AS (
            SELECT _key FROM (SELECT {key} AS _key, TRUE AS is_left FROM {left}
                              UNION ALL SELECT {key}, FALSE FROM {right})
            WHERE {(heavy[0] | heavy[1]).holds_sql(["_key"])}
            GROUP BY _key HAVING min(is_left) <> max(is_left)
        )
        SELECT * EXCEPT (_left_slice, _right_slice, _left_copied, _right_copied)
        FROM ({build_salted_sql(left, "left", "right")}) FULL JOIN ({build_salted_sql(right, "right", "left")})
            USING ({key}, _left_slice, _right_slice)
        WHERE (_left_copied IS NOT NULL AND _right_copied IS NOT NULL)
           OR NOT coalesce(_left_copied, _right_copied)
    """


def join_using(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join on shared key columns without salting, preserving the left side's column order.

    With ``null_safe``, null keys match each other as they do in a pandas merge.
    """
    right_aliases = {key: f"_other{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) if null_safe else F.col(key) == F.col(alias)
        for key, alias in right_aliases.items()
    ]
    joined_df = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how == "full":
        joined_df = joined_df.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined_df.drop(*right_aliases.values())


def _assign_salt(num_buckets: Column) -> Column:
    return F.when(
        num_buckets > 1, F.pmod(row_salt(), num_buckets).cast("int")
    ).otherwise(0)


def _explode_salts(num_buckets: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_buckets - 1))


def _validate_join_keys(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str,
    allowed: Sequence[str],
) -> list[str]:
    if how not in allowed:
        raise ValueError(f"Join type must be one of {allowed}, not {how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    for key in keys:
        # Equal values of different types hash differently, so their salt buckets would not match.
        if left.schema[key].dataType != right.schema[key].dataType:
            raise TypeError(f"Join key {key!r} must have the same type on both sides")
    return keys
