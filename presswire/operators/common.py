"""Helpers shared by the operators: dates, bounded broadcasts, chunked running totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Dimension tables up to this many rows are broadcast; bigger ones are shuffled.
BROADCAST_MAX_ROWS = 100_000


def parse_day(text: str) -> dt.date:
    """A calendar day from ``Y-M-D`` text; month and day may be unpadded (2018-10-3)."""
    year, month, day = (int(p) for p in str(text).strip().split("-"))
    return dt.date(year, month, day)


def day_start(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


def in_days(ts: Column, from_day: str, to_day: str) -> Column:
    """``ts`` within the UTC calendar days from_day..to_day, both inclusive."""
    lo = day_start(parse_day(from_day))
    hi = day_start(parse_day(to_day) + dt.timedelta(days=1))
    return (ts >= F.lit(lo)) & (ts < F.lit(hi))


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint for a dimension table whose row count is checked first.

    Above the bound the table is returned as it is, and the join shuffles.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def chunked_running(df: DataFrame, group_cols: list[str], chunk: Column, order_cols: list[Column],
                    measures: dict[str, Column], how: str = "sum", include_current: bool = True) -> DataFrame:
    """Running totals (or maxima) in order, without putting a whole group on one task.

    A single window over a group would sort the group in one task, and one
    group may hold a large share of the data.  Rows are cut into chunks that
    follow the order (``chunk`` must be non-decreasing in ``order_cols``):
    per-chunk totals are small and get a prefix over the chunks, and the
    row-level window then runs within each chunk only.  ``how`` is ``sum`` or
    ``max``; each measure gets a column ``run_<name>``.
    """
    agg = F.sum if how == "sum" else F.max
    staged = df.withColumn("_chunk", chunk)
    totals = staged.groupBy(*group_cols, "_chunk").agg(
        *[agg(col).alias(f"_tot_{name}") for name, col in measures.items()])
    before = Window.partitionBy(*group_cols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(*group_cols, "_chunk",
                          *[agg(f"_tot_{name}").over(before).alias(f"_base_{name}") for name in measures])
    frame_end = Window.currentRow if include_current else -1
    within = Window.partitionBy(*group_cols, "_chunk").orderBy(*order_cols) \
        .rowsBetween(Window.unboundedPreceding, frame_end)
    joined = staged.join(bases, [*group_cols, "_chunk"], "left")
    out = joined
    for name, col in measures.items():
        inner = agg(col).over(within)
        base = F.col(f"_base_{name}")
        if how == "sum":
            value = F.coalesce(base, F.lit(0)) + F.coalesce(inner, F.lit(0))
        else:
            value = F.greatest(base, inner)
        out = out.withColumn(f"run_{name}", value)
    return out.drop("_chunk", *[f"_base_{name}" for name in measures])


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))
