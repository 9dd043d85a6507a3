"""Parallel reads of a table split into key ranges.

The split follows the JDBC source: ``partitions`` ranges of equal stride between
``lower`` and ``upper``, the first open below (and taking NULL keys), the last open
above. Each range becomes its own scan with the range predicate pushed to the
source, so on a key-sorted Parquet table each scan reads only its own row groups.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def range_predicates(column: str, lower: int, upper: int, partitions: int) -> list[Column]:
    """One predicate per key range; together they cover every value exactly once."""
    if partitions < 1:
        raise ValueError("partitions must be at least 1")
    if partitions == 1 or upper - lower < partitions:
        return [F.lit(True)]
    stride = upper // partitions - lower // partitions
    c = F.col(column)
    preds = []
    bound = lower
    for i in range(partitions):
        lo, hi = bound, bound + stride
        if i == 0:
            preds.append((c < hi) | c.isNull())
        elif i == partitions - 1:
            preds.append(c >= lo)
        else:
            preds.append((c >= lo) & (c < hi))
        bound = hi
    return preds


def range_index(column: str, lower: int, upper: int, partitions: int) -> Column:
    """The number (0 to ``partitions - 1``) of the range holding each key, by the
    same rule as ``range_predicates``. Used to store a table partitioned by range."""
    expr = None
    for i, pred in enumerate(range_predicates(column, lower, upper, partitions)):
        expr = F.when(pred, F.lit(i)) if expr is None else expr.when(pred, F.lit(i))
    return expr


def read_range_partitions(scan: DataFrame, partition_column: str, partitions: int,
                          where: Column | None = None) -> DataFrame:
    """Union of one scan per stored range folder (``partition_column=i``), each
    pruned to its folder and with ``where`` pushed to the reader."""
    parts = []
    for i in range(partitions):
        cond = F.col(partition_column) == F.lit(i)
        parts.append(scan.where(cond if where is None else cond & where))
    return reduce(DataFrame.unionByName, parts).drop(partition_column)
