"""Prefix sums and lags over a global ordering, without a single-partition window.

Rows are range-partitioned by a fixed list of bounds. Window functions run within each range, and one offset
or one boundary row carries over to the next range. The results do not depend on the choice of bounds.
Range and task counts scale with the row count, so a small cluster processes a large corpus in many small tasks.
The list of bounds has a few entries per task and a fixed maximum length. No Python code runs on executors.
"""

import json
import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    desc,
    from_json,
    get,
    lag,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, LongType

from formcast.session import get_num_task_slots

_RANGES_PER_TASK = 8
_SAMPLES_PER_RANGE = 4

# About 100 MB of documents. _MAX_TASKS limits the number of range bounds; beyond it, tasks grow and may spill.
_ROWS_PER_TASK = 50_000
_MAX_TASKS = 20_000


def with_exclusive_prefix_sum(
    df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over all preceding rows in ascending ``keys`` order, nulls first.

    ``df`` is scanned three times for its keys and values, so materialize it first. It is shuffled once.
    """
    bounds, num_tasks = _compute_range_bounds(df, keys)
    ranged_df = df.withColumn("_range", _range_id(df, keys, bounds))
    range_totals = dict(ranged_df.groupBy("_range").agg(F.sum(value)).collect())
    range_offsets = list(
        accumulate(
            (range_totals.get(index, 0) for index in range(len(bounds))), initial=0
        )
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sum = (
        get(_array_literal(range_offsets, LongType()), "_range")
        + F.sum(value).over(window)
        - value
    )
    return (
        _repartition_by_range_id(ranged_df, num_tasks)
        .withColumn(output_col, prefix_sum)
        .drop("_range")
    )


def with_cyclic_lag(df: DataFrame, key: str, values: dict[str, Column]) -> DataFrame:
    """Add each column in ``values``, plus ``previous_<name>`` with its value from the preceding row by ``key``.

    The lag wraps around, so the first row gets the values of the last. Keys must be unique and non-null.
    """
    max_key = df.agg(F.max(key).alias(key)).first().asDict()
    bounds, num_tasks = _compute_range_bounds(df, [key])
    bounds = [bound for bound in bounds if bound != max_key] + [max_key]
    ranged_df = df.withColumn("_range", _range_id(df, [key], bounds))
    # Each bound is the last row of its range. Replicate it into the next range, sorted first, to seed the lag.
    is_last = get(_array_literal(bounds, df.select(key).schema), "_range")[key] == col(
        key
    )
    range_ids = when(
        is_last, array("_range", (col("_range") + 1) % len(bounds))
    ).otherwise(array("_range"))
    window = Window.partitionBy("_range").orderBy(desc("_visitor"), key)
    return (
        _repartition_by_range_id(
            ranged_df.select(
                *df.columns, posexplode(range_ids).alias("_visitor", "_range")
            ),
            num_tasks,
        )
        .withColumns(values)
        .withColumns({f"previous_{name}": lag(name).over(window) for name in values})
        .filter(col("_visitor") == 0)
        .drop("_visitor", "_range")
    )


def _compute_range_bounds(df: DataFrame, keys: Sequence[str]) -> tuple[list[dict], int]:
    """Return sampled keys, ascending, that split ``df`` into roughly equal ranges, and the target task count."""
    num_rows = df.count()
    num_tasks = max(
        get_num_task_slots(df.sparkSession),
        min(math.ceil(num_rows / _ROWS_PER_TASK), _MAX_TASKS),
    )
    num_samples = num_tasks * _RANGES_PER_TASK * _SAMPLES_PER_RANGE
    sample_modulus = num_rows // num_samples + 1
    sample_df = df.select(*keys).filter(pmod(xxhash64(*keys), lit(sample_modulus)) == 0)
    sorted_sample = sample_df.orderBy(*keys).limit(2 * num_samples).collect()
    return [
        row.asDict()
        for row in sorted_sample[_SAMPLES_PER_RANGE - 1 :: _SAMPLES_PER_RANGE]
    ], num_tasks


def _repartition_by_range_id(ranged_df: DataFrame, num_tasks: int) -> DataFrame:
    """Repartition by ``_range``, omitting the partition count if the default suffices so that AQE can coalesce."""
    use_default_partitions = num_tasks <= get_num_task_slots(ranged_df.sparkSession)
    return (
        ranged_df.repartition("_range")
        if use_default_partitions
        else ranged_df.repartition(num_tasks, "_range")
    )


def _range_id(df: DataFrame, keys: Sequence[str], bounds: list[dict]) -> Column:
    """Return the number of bounds less than each row's keys, found by binary search."""
    bounds_array = _array_literal(bounds, df.select(*keys).schema)
    row_key = struct(*keys)
    steps = lit([1 << bit for bit in range(len(bounds).bit_length(), -1, -1)])
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: acc
        + when(get(bounds_array, acc + step - 1) < row_key, step).otherwise(0),
    )


def _array_literal(values: list, element_type: DataType) -> Column:
    """Build an array that the optimizer constant-folds into one literal, avoiding one expression per element."""
    return from_json(lit(json.dumps(values)), ArrayType(element_type))
