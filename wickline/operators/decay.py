"""Exponential smoothing of a full series, computed in parallel blocks without Python UDFs."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.timestamps import floor_div
from wickline.operators.series import SLICE, Series
from wickline.storage import stored

# Within a block, terms are scaled up by decay ** -position; this bounds the factor's logarithm.
_MAX_LOG_SCALE = 100


class Decaying(NamedTuple):
    """The recurrence `sum[t] = decay * sum[t - 1] + term[t]`, which starts from 0."""

    term: Column
    decay: float


def decayed_sums(series: Series, **recurrences: Decaying) -> DataFrame:
    """Return the rows of `series` with one added column per recurrence. Null terms count as 0.

    Within a block, the recurrence is a running sum of rescaled terms. Each block then adds the
    carry-in from preceding blocks, decayed by the number of rows in between. The lookback extends
    until the weight underflows to zero, so no history representable as a double is truncated.
    """
    if not all(0 < decay < 1 for _, decay in recurrences.values()):
        raise ValueError("a decay must lie strictly between 0 and 1")
    decay_rates = [-math.log(decay) for _, decay in recurrences.values()]
    block_rows = max(1, int(_MAX_LOG_SCALE / max(decay_rates)))
    lookback_rows = math.ceil(-math.log(math.ulp(0.0)) / min(decay_rates))

    block_keys = [*series.slice_keys, "_block"]
    index = F.col("_index")
    rows = stored(
        series.sliced.withColumn("_index", F.row_number().over(series.window) - 1)
    )
    rows = rows.withColumns(
        {"_block": floor_div(index, block_rows), "_step": index % block_rows + 1}
    )
    scaled_sums = {
        name: F.sum(F.zeroifnull(term) * F.pow(decay, -F.col("_step")))
        for name, (term, decay) in recurrences.items()
    }

    blocks = rows.groupBy(*block_keys).agg(
        F.count("*").alias("_size"),
        *[
            (scaled_sums[name] * F.pow(recurrences[name].decay, F.count("*"))).alias(
                name
            )
            for name in recurrences
        ],
    )
    key_window = Window.partitionBy(*series.keys)
    lookback_window = key_window.orderBy("_end").rangeBetween(
        -lookback_rows - block_rows, -1
    )
    blocks = blocks.withColumn(
        "_end", F.sum("_size").over(key_window.orderBy(SLICE, "_block"))
    )
    blocks = blocks.withColumn(
        "_earlier", F.collect_list(F.struct("_end", *recurrences)).over(lookback_window)
    )
    carry_ins = blocks.select(
        *block_keys,
        *[
            _block_carry_in(name, recurrences[name].decay).alias(f"_from_{name}")
            for name in recurrences
        ],
    )

    block_window = Window.partitionBy(*block_keys).orderBy("_step")
    columns = {
        name: (F.col(f"_from_{name}") + scaled_sums[name].over(block_window))
        * F.pow(decay, "_step")
        for name, (_, decay) in recurrences.items()
    }
    return (
        rows.join(carry_ins, block_keys)
        .withColumns(columns)
        .select(*series.rows.columns, *recurrences)
    )


def _block_carry_in(name: str, decay: float) -> Column:
    """Return the recurrence's value just before a block starts."""
    block_start = F.col("_end") - F.col("_size")
    return F.aggregate(
        "_earlier",
        F.lit(0.0),
        lambda acc, block: acc
        + block[name] * F.pow(decay, block_start - block["_end"]),
    )
