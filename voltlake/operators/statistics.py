"""Percent of total, period-over-period growth and medians over aggregated rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions.numbers import percent


def share_of_total(df: DataFrame, value_col: str, decimal_places: int = 2) -> Column:
    """Return each row's ``value_col`` as a percentage of the total over ``df``.

    The total is a scalar subquery because an unpartitioned window would move all rows to a single task.
    """
    return percent(F.col(value_col), df.agg(F.sum(value_col)).scalar(), decimal_places)


def period_growth(
    df: DataFrame, period_col: str, value_col: str, previous_col: str, growth_col: str
) -> DataFrame:
    """Add the value of the previous available period and the percentage change from it.

    ``df`` has one row per period of a bounded calendar, so an unpartitioned window is safe.
    """
    previous = F.lag(value_col).over(Window.orderBy(period_col))
    return df.withColumns(
        {
            previous_col: previous,
            growth_col: percent(F.col(value_col) - previous, previous, 1),
        }
    )


def with_middle_values(
    histogram: DataFrame, groups: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add ``middle``, which holds each group's one or two middle values; their mean is the exact median.

    ``histogram`` has one row per group and distinct value, so duplicates do not increase the window size. Null
    values are ignored.
    """
    weight = F.when(F.isnotnull(value_col), F.col(count_col)).otherwise(0)
    group_window = Window.partitionBy(*groups)
    total = F.sum(weight).over(group_window)
    cumulative = F.sum(weight).over(group_window.orderBy(value_col))
    spans_midpoint = (cumulative * 2 >= total) & ((cumulative - weight) * 2 <= total)
    return histogram.withColumn("middle", F.when(spans_midpoint, F.col(value_col)))
