"""Global running sums over rows in a total order, from per-partition totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.staging import free_name, staged


def running_sums(rows: DataFrame, order: list[Column], sums: dict[str, Column], job: str) -> DataFrame:
    """Add ``before_<name>`` and ``total_<name>`` for every column in ``sums``.

    ``before_<name>`` is the sum over all earlier rows, ``total_<name>`` the sum over
    all rows. Rows are dealt into ranges of the order; each range is summed on its
    own, and only one row per range takes part in the sum across ranges. Ties keep
    the order in which the rows were read, so rows that are equal still get places
    of their own and a value that fills a third of the table is cut like any other.
    """
    tie, part = free_name(rows, "tie"), free_name(rows, "part")
    dealt = rows.withColumn(tie, F.monotonically_increasing_id())
    for name, value in sums.items():
        dealt = dealt.withColumn(f"own_{name}", value.cast("long"))
    dealt = staged(dealt.repartitionByRange(*order, F.col(tie)).withColumn(part, F.spark_partition_id()), job)
    totals = dealt.groupBy(part).agg(*(F.sum(f"own_{name}").alias(f"own_{name}") for name in sums))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        part,
        *((F.sum(f"own_{name}").over(earlier) - F.col(f"own_{name}")).alias(f"base_{name}") for name in sums),
        *(F.sum(f"own_{name}").over(everything).alias(f"total_{name}") for name in sums),
    )
    inside = Window.partitionBy(part).orderBy(*order, tie).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = dealt.withColumns({f"upto_{name}": F.sum(f"own_{name}").over(inside) for name in sums})
    placed = placed.join(F.broadcast(offsets), part)  # one row per partition
    for name in sums:
        placed = placed.withColumn(
            f"before_{name}", F.col(f"base_{name}") + F.col(f"upto_{name}") - F.col(f"own_{name}")
        )
    spent = [f"{kind}_{name}" for kind in ("own", "upto", "base") for name in sums]
    return placed.drop(tie, part, *spent)
