"""Sliding totals per address without a copy of a row for each window.

A row that counts in the windows (or ticks) ``first`` to ``last`` changes the
totals of its address in two places only: it adds itself at ``first`` and takes
itself away after ``last``. Put in order, the running sums of these changes are
the totals of every window, and neighbouring windows with the same rows share one
span. So memory and shuffles follow the input and not the number of windows.

Windows are cut into blocks, which are dealt over the tasks, so no task holds an
address's whole history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from botwatch.functions.timecols import floor_div

#: A block is this many times as long as a row's reach, so few rows lie in two blocks.
BLOCK_REACHES = 6


def dealt_to_blocks(rows: DataFrame, reach: int, reaches: int = BLOCK_REACHES) -> DataFrame:
    """``rows`` (ip, first, last, ...) once for each ``block`` of windows that they
    count in, with ``first`` and ``last`` cut to it, partitioned by address and block.

    ``reach`` is the largest number of windows that a row counts in.
    """
    size, block = reach * reaches, F.col("block")
    dealt = rows.withColumn("block", F.explode(F.sequence(floor_div(F.col("first"), size), floor_div(F.col("last"), size))))
    return dealt.repartition("ip", "block").withColumns({
        "first": F.greatest(F.col("first"), block * size), "last": F.least(F.col("last"), block * size + F.lit(size - 1))})


def span_totals(rows: DataFrame, sums: list[str], reach: int, worth: Callable[..., Column] | None = None) -> DataFrame:
    """(ip, block, first, last, ``sums``, categories): the totals of each run of windows.

    ``rows`` hold ip, category_id, first, last and the columns to sum, of which the
    first counts events. A category counts once in each window: a row adds it only
    from where the rows before it, in order of ``first``, no longer reach.

    ``worth`` leaves out blocks of an address before their changes are made and put in
    order. It gets the block's sums and its distinct categories by name; no window in
    the block has more of any.
    """
    earlier = Window.partitionBy("ip", "block", "category_id").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    dealt = dealt_to_blocks(rows, reach).withColumn("reached", F.max("last").over(earlier))
    if worth:
        # Rows already lie in order of address and block, so this sorts nothing.
        block = Window.partitionBy("ip", "block")
        most = {c: F.sum(c).over(block) for c in sums} | {"categories": F.count_if(F.col("reached").isNull()).over(block)}
        dealt = dealt.withColumn("worth", worth(**most)).where("worth")
    dealt = dealt.withColumn("new_from", F.greatest(F.col("first"), F.col("reached") + 1))
    is_new, none = F.col("new_from") <= F.col("last"), F.lit(0).cast("long")

    def change(at: Column, sign: int | None, categories: Column) -> Column:
        return F.struct(at.alias("at"), *[(F.col(c) * sign if sign else none).alias(c) for c in sums], categories.cast("long").alias("categories"))

    later = is_new & (F.col("new_from") > F.col("first"))
    changes = F.array(change(F.col("first"), 1, F.col("new_from") == F.col("first")),
                      change(F.col("last") + 1, -1, -is_new.cast("int")),
                      F.when(later, change(F.col("new_from"), None, F.lit(1))))
    changed = dealt.select("ip", "block", F.inline(F.array_compact(changes)))
    ordered = Window.partitionBy("ip", "block").orderBy("at")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = changed.select("ip", "block", F.col("at").alias("first"), (F.lead("at").over(ordered) - 1).alias("last"),
                           *[F.sum(c).over(so_far).alias(c) for c in [*sums, "categories"]])
    return spans.where((F.col("first") <= F.col("last")) & (F.col(sums[0]) > 0))


def span_aggregates(rows: DataFrame, reach: int, **aggregates: Callable[[WindowSpec], Column]) -> DataFrame:
    """(ip, block, first, last, ``aggregates``): any aggregates over the rows of each run of windows.

    ``rows`` (ip, slot, ...) count in the ``reach`` windows that begin at or before
    their slot. Each aggregate is given the moving frame to be taken over, and must
    pass over nulls. One frame is held at a time, so large aggregates such as
    sketches need no memory for each group.
    """
    values = [c for c in rows.columns if c not in ("ip", "slot")]
    nothing = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in values]

    def border(at: Column) -> Column:
        return F.struct(at.alias("at"), F.lit(True).alias("border"), *nothing)

    ranged = rows.withColumns({"first": F.col("slot") - F.lit(reach - 1), "last": F.col("slot")})
    own = F.struct(F.col("slot").alias("at"), F.lit(False).alias("border"), *values)
    placed = dealt_to_blocks(ranged, reach).select("ip", "block", F.inline(F.array(own, border(F.col("first")), border(F.col("last") + 1))))
    ordered = Window.partitionBy("ip", "block").orderBy("at")
    inside = ordered.rangeBetween(0, reach - 1)
    found = placed.select("ip", "block", "at", "border", F.count_if(~F.col("border")).over(inside).alias("rows"),
                          *[a(inside).alias(name) for name, a in aggregates.items()])
    spans = found.where("border").withColumn("last", F.lead("at").over(ordered) - 1).where(
        (F.col("at") <= F.col("last")) & (F.col("rows") > 0))
    return spans.select("ip", "block", F.col("at").alias("first"), "last", *aggregates)


def each_window(spans: DataFrame, name: str) -> DataFrame:
    """One row for each window of each span: its number in ``name``."""
    return spans.withColumn(name, F.explode(F.sequence("first", "last"))).drop("first", "last", "block")
