"""Top-k rankings and exact order statistics without shuffling an entire group to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.logic import any_of
from wickline.functions.timestamps import floor_div
from wickline.operators.joins import prepare_lookup_side
from wickline.operators.series import Series, total
from wickline.storage import materialize

Rank = Callable[[Column], Column]


def top_k(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `rank_no`.

    Spark pushes the window group limit below the shuffle, so each task shuffles only a few rows
    even for a large group.
    """
    rank_no = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank_no", rank_no).filter(F.col("rank_no") <= k)


def percentile_position(percent: int) -> Rank:
    """Return a function that maps a group's size to its nearest-rank percentile position."""
    return lambda size: floor_div(size * percent + 99, 100)


def magnitude_bin(value: Column) -> Column:
    """Map a value to one of fewer than 50,000 order-preserving log-scale bins, about 3% wide."""
    return F.signum(value) * F.rint(32 * F.log1p(F.abs(value) * 1e9)) + 0.0


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    subtotals: Callable[[Column], Column] | None = None,
    **ranks: Rank,
) -> DataFrame:
    """Compute each group's exact values at the given ascending ranks, without a full sort.

    Each function in `ranks` maps the group size to a 1-based position. The result contains the
    keys, `value_count`, `value_sum`, `value_max`, and two columns per rank: `<name>`, the value at
    that position, and `<name>_sum`, the cumulative sum through that position.

    The first pass builds a histogram to find the bin containing each position. The second counts
    occurrences of each distinct value in those bins only. `df` is read twice.

    `subtotals` maps the key struct to an array of key structs, the groups to report instead. It is
    applied to the histogram to avoid exploding the input rows.
    """
    binned = df.select(
        F.struct(*keys).alias("own"),
        magnitude_bin(F.col(value_column)).alias("cell"),
        F.col(value_column).alias("value"),
    )
    aggregates = [F.count("*").alias("count"), F.sum("value").alias("sum")]
    positions = {name: rank(F.col("value_count")) for name, rank in ranks.items()}

    def contains_rank(position: Column) -> Column:
        return (position - F.col("count_below")).between(1, F.col("count"))

    bin_window = Window.partitionBy("group").orderBy("cell")
    all_bins = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_bins = bin_window.rowsBetween(Window.unboundedPreceding, -1)
    histogram = binned.groupBy("own", "cell").agg(
        *aggregates, F.max("value").alias("max")
    )
    if subtotals:
        subtotal_bins = materialize(histogram).withColumn(
            "group", F.explode(subtotals(F.col("own")))
        )
        histogram = subtotal_bins.groupBy("group", "cell").agg(
            F.sum("count").alias("count"),
            F.sum("sum").alias("sum"),
            F.max("max").alias("max"),
        )
    target_bins = (
        histogram.withColumnRenamed("own", "group")
        .withColumns(
            {
                "value_count": F.sum("count").over(all_bins),
                "value_sum": F.sum("sum").over(all_bins),
                "value_max": F.max("max").over(all_bins),
                "count_below": F.zeroifnull(F.sum("count").over(preceding_bins)),
                "sum_below": F.zeroifnull(F.sum("sum").over(preceding_bins)),
            }
        )
        .filter(any_of(contains_rank(position) for position in positions.values()))
        .drop("count", "sum", "max")
    )

    if subtotals:
        bin_lookup = target_bins.join(
            subtotal_bins.select("group", "cell", "own"), ["group", "cell"]
        )
    else:
        bin_lookup = target_bins.withColumn("own", F.col("group"))
    candidates = materialize(
        binned.join(prepare_lookup_side(bin_lookup), ["own", "cell"])
        .groupBy(*target_bins.columns, "value")
        .agg(*aggregates)
    )
    ranked = (
        Series.by_size(candidates, ["group", "cell"], ["value"])
        .running(
            include_own_row=False,
            passed=total(F.col("count")),
            summed=total(F.col("sum")),
        )
        .rows.withColumn("count_below", F.col("count_below") + F.col("passed"))
        .withColumn("sum_below", F.col("sum_below") + F.col("summed"))
    )
    rank_columns = []
    for name, position in positions.items():
        running_sum = F.col("sum_below") + (position - F.col("count_below")) * F.col(
            "value"
        )
        rank_columns.append(
            F.max(F.when(contains_rank(position), F.col("value"))).alias(name)
        )
        rank_columns.append(
            F.max(F.when(contains_rank(position), running_sum)).alias(f"{name}_sum")
        )
    summary = ranked.groupBy("group", "value_count", "value_sum", "value_max").agg(
        *rank_columns
    )
    return summary.select("group.*", *summary.columns[1:])
