"""Joins that handle lookup tables of any size and heavily skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from clickloom.operators.concurrency import shuffle_tasks
from clickloom.operators.counts import summarise
from clickloom.sources.storage import materialize

# Default broadcast threshold per join, in bytes, and the session config key that overrides it.
BROADCAST_BYTES = 64 << 20
BROADCAST_CONFIG_KEY = "spark.clickloom.broadcastBytes"

# Hot keys are detected from a sample. It only determines which keys to salt; no rows are dropped.
SKEW_SAMPLE_FRACTION = 0.001
HOT_KEY_ROWS = 50_000
# Salt at most N keys per task. Any remaining key accounts for less than 1/N of a task's rows.
HOT_KEYS_PER_TASK = 4


def get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_CONFIG_KEY, str(BROADCAST_BYTES)))


def is_broadcastable(df: DataFrame) -> bool:
    """Scan the DataFrame and check whether its estimated size is within the broadcast threshold."""
    size_bytes = df.selectExpr(f"coalesce(sum({row_bytes(df.schema)}), 0)").collect()[
        0
    ][0]
    return size_bytes <= get_broadcast_threshold(df.sparkSession)


def size_aware_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner join to a table with unique keys, using a broadcast if small, else ``skew_join``."""
    lookup_df = materialize(lookup_df)
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), list(join_keys))
    return skew_join(df, lookup_df.hint("merge"), join_keys)


def skew_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner join to a table with unique keys, salting hot keys to spread them across partitions.

    The lookup row for a hot key is replicated once per salt. Each input row's salt depends on its
    values and its source partition, so even exact duplicates are spread out.
    """
    # Cast to common types so the hashes match even if one side is INT and the other BIGINT.
    key_types = df.select(*join_keys).union(lookup_df.select(*join_keys)).dtypes
    key_hash = (
        f"xxhash64({', '.join(f'CAST({key} AS {dtype})' for key, dtype in key_types)})"
    )
    sample_df = df.selectExpr(f"{key_hash} AS fingerprint").sample(
        SKEW_SAMPLE_FRACTION, seed=0
    )
    num_partitions = shuffle_tasks(df.sparkSession)
    hot_keys = (
        summarise(sample_df, ["fingerprint"], "count(*) AS seen")
        .filter(f"seen >= {HOT_KEY_ROWS * SKEW_SAMPLE_FRACTION}")
        .orderBy(F.desc("seen"))
        .take(HOT_KEYS_PER_TASK * num_partitions)
    )
    if not hot_keys:
        return df.join(lookup_df, list(join_keys))
    num_salts = f"if({key_hash} IN ({', '.join(f'{row[0]}L' for row in hot_keys)}), {num_partitions}, 1)"
    salt = f"pmod(hash(spark_partition_id(), {', '.join(df.columns)}), {num_salts})"
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {num_salts} - 1)) AS _salt"
    )
    return (
        df.selectExpr("*", f"{salt} AS _salt")
        .join(replicated_df, [*join_keys, "_salt"])
        .drop("_salt")
    )


def row_bytes(schema: StructType) -> str:
    """Build SQL estimating the hash table bytes of a row of numbers, strings and numeric arrays."""
    return " + ".join(
        ["32L", *(_field_bytes(field.name, field.dataType) for field in schema)]
    )


def _field_bytes(field_name: str, dtype: DataType) -> str:
    if isinstance(dtype, StringType):
        return f"16 + coalesce(octet_length({field_name}), 0)"
    if isinstance(dtype, ArrayType):
        return f"24 + 8 * coalesce(array_size({field_name}), 0)"
    return "8"
