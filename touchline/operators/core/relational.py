"""Deduplication, joins and unions."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    from_json,
    inline,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from touchline.functions.text import ColumnOrName
from touchline.schemas import STRING, make_struct


def first_per_key(
    rows: DataFrame, keys: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order. Null is treated as a regular key value.

    Spark plans this filter as a window group limit that runs both before and after the shuffle, so at most one row
    per key is shuffled from each input partition, even for skewed keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def skew_aware_join(
    rows: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on shared key columns so that adaptive query execution (AQE) can split skewed partitions of ``rows``.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing downstream relies on the
    join's partitioning. A table that was just grouped by the join key, as lookups often are, prevents this.
    Null-safe keys hash differently from plain keys, so this join always gets its own shuffles. Spark still decides,
    based on size, whether to broadcast one side instead.
    """
    if not nulls_match:
        right_df = right_df.dropna(subset=list(keys))
    aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    condition = expr(
        " AND ".join(f"`{key}` <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(right_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def without_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast. Use for tables that grow with the input.

    Spark estimates a stored table's size from its compressed size. A table of repetitive ids can fall below the
    broadcast threshold despite being many times larger in memory, and every broadcast collects it on the driver.
    """
    return df.hint("merge")


def spread(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition ahead of a row explosion. AQE would otherwise size the tasks by their small input."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *columns)


def salted_join(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str], piece_size: int = 256
) -> DataFrame:
    """Run a many-to-many inner join with salted keys, so that no single task writes all the output of a hot key.

    Each side hashes a key's rows into buckets of about ``piece_size`` rows. Each pair of buckets is joined separately.
    """
    tagged_keys_df = rows.select(*keys, lit(True).alias("_is_left")).union(
        right_df.select(*keys, lit(False))
    )
    bucket_counts_df = tagged_keys_df.groupBy(*keys).agg(
        expr(f"ceil(count_if(_is_left) / {piece_size}) AS _left"),
        expr(f"ceil(count_if(NOT _is_left) / {piece_size}) AS _right"),
    )

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        with_counts_df = skew_aware_join(
            df, bucket_counts_df.filter("_left > 0 AND _right > 0"), keys, "inner"
        )
        salted_df = with_counts_df.withColumn(
            salt_col, pmod(xxhash64(*df.columns), salt_col)
        )
        return salted_df.withColumn(
            other_salt_col, expr(f"explode(sequence(0, {other_salt_col} - 1))")
        )

    salted_keys = [*keys, "_left", "_right"]
    joined_df = spread(add_salt(rows, "_left", "_right"), *salted_keys).join(
        add_salt(right_df, "_right", "_left"), salted_keys
    )
    return joined_df.drop("_left", "_right")


def repeat_rows(
    rows: DataFrame, repeat_count: Column, chunk_size: int = 10_000
) -> DataFrame:
    """Repeat each row ``repeat_count`` times. Large counts are split into chunks and distributed across tasks."""
    chunks_df = (
        rows.withColumn("_times", repeat_count)
        .filter("_times > 0")
        .withColumn("_from", explode(sequence(lit(1), "_times", lit(chunk_size))))
        .transform(spread, *rows.columns, "_from")
    )
    copy_numbers = sequence("_from", least("_times", col("_from") + chunk_size - 1))
    return chunks_df.withColumn("_copy", explode(copy_numbers)).select(*rows.columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Each union re-analyzes its child plans, so the inputs are combined as a balanced tree instead of sequentially.
    """
    first, *rest = dfs
    if not rest:
        return first
    midpoint = len(rest) // 2
    return union_all([first, *rest[:midpoint]]).unionByName(
        union_all(rest[midpoint:]), allowMissingColumns=True
    )


def union_all_parallel(*builders: Callable[[], DataFrame]) -> DataFrame:
    """Build DataFrames concurrently and combine them with ``union_all``. Use for plans that are slow to analyze."""
    with ThreadPoolExecutor(len(builders)) as pool:
        return union_all(pool.map(lambda build: build(), builders))


def combine_counts(dfs: Iterable[DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """Sum the count columns of several DataFrames into one row per key, without a join. Missing counts are 0."""
    union_df = union_all(dfs)
    count_cols = [name for name in union_df.columns if name not in keys]
    return union_df.groupBy(*keys).agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols]
    )


def literal_rows(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: StructType
) -> DataFrame:
    """Build a small DataFrame from a literal in the query plan. ``createDataFrame`` would start Python workers."""
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(json.dumps(rows)), ArrayType(schema)))
    )


def literal_keys(spark: SparkSession, column: str, values: Iterable[str]) -> DataFrame:
    """Build one row per key value. Union the result with counts to include keys that have no data."""
    return literal_rows(
        spark, [{column: value} for value in values], make_struct(**{column: STRING})
    )
