"""JDBC tables: whole-table and subquery reads, parallel reads by key range, and the
overwrite, truncate and append sinks.

Connection settings (``url``, ``driver``, ``user``, ``password``) come from the
caller as options; nothing here names a server or a credential.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, options: dict[str, str], table: str | None = None,
              query: str | None = None, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """Read a table or the result of a subquery run by the database.

    With ``partition_column`` the read is split into ``partitions`` key ranges
    between ``lower`` and ``upper``. The bounds only set the stride: the first and
    last ranges are open, so rows outside the bounds are still returned.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").options(**options)
    reader = reader.option("dbtable", table if table is not None else f"({query}) q")
    if partition_column is not None:
        if lower is None or upper is None or partitions is None:
            raise ValueError("a partitioned read needs lower, upper and partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(partitions)))
    return reader.load()


def write_jdbc(df: DataFrame, options: dict[str, str], table: str, mode: str = "append",
               truncate: bool = False) -> None:
    """Write to a database table.

    ``mode="overwrite"`` drops and recreates the table unless ``truncate`` is set,
    in which case the table is emptied and its definition kept. ``append`` adds rows.
    """
    writer = df.write.format("jdbc").options(**options).option("dbtable", table).mode(mode)
    if truncate:
        writer = writer.option("truncate", "true")
    writer.save()
