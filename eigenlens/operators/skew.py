"""Helpers that balance tasks when keys are skewed or the input is a single small file."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Any key outside the 1,024 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1024
MAX_SALTS = 4096
MIN_ROWS_PER_SALT = 64
MAX_BROADCAST_BYTES = 32 << 20


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    A scan with at least two partitions per core is returned unchanged, so large inputs are never shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() < 2 * parallelism
        else df
    )


def _allocate_hot_key_salts(df: DataFrame, key_hash: Column) -> dict[int, int]:
    """Return the number of salts per hot key, allocating up to about ``MAX_SALTS`` in proportion to row count."""
    top_keys = (
        df.groupBy(key_hash)
        .count()
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    rows_per_salt = max(
        MIN_ROWS_PER_SALT, sum(count for _, count in top_keys) // MAX_SALTS
    )
    return {
        key: math.ceil(count / rows_per_salt)
        for key, count in top_keys
        if count > rows_per_salt
    }


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str | Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table, salting hot keys to spread them across tasks. Keys are counted eagerly.

    The salt is a hash of ``salt_by`` and the input partition ID, so identical rows are also spread out
    and a retried task assigns the same salts. Only the lookup rows for hot keys are replicated.
    ``how`` must be "inner" or "left".
    """
    key_hash = F.xxhash64(
        *(F.col(key).cast(df.schema[key].dataType) for key in join_keys)
    )
    salt_counts = _allocate_hot_key_salts(df, key_hash)
    if not salt_counts:
        return df.join(lookup_df, list(join_keys), how)
    # Build the map as SQL text so it reaches Spark in one call instead of thousands.
    hashes_sql, counts_sql = (
        ", ".join(map(str, values))
        for values in (salt_counts.keys(), salt_counts.values())
    )
    num_salts = F.expr(
        f"if(_group IN ({hashes_sql}), map_from_arrays(array({hashes_sql}), array({counts_sql}))[_group], 1)"
    )

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.withColumn("_group", key_hash)
            .withColumn("_salt", salt)
            .drop("_group")
        )

    replicated_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0).cast("bigint"), num_salts - 1))
    )
    salted_df = add_salt(
        df, F.pmod(F.xxhash64(salt_by, F.spark_partition_id()), num_salts)
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str | Column,
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Broadcast-join the lookup table if it fits, avoiding a shuffle of ``df``; otherwise use ``salted_join``.

    ``lookup_df`` is usually small. Its size is measured eagerly, so it should already be written or materialized.
    """
    size_bytes = (
        lookup_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).collect()[0][0]
        or 0
    )
    if size_bytes <= max_broadcast_bytes:
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, salt_by, how)
