"""File formats the loading jobs receive: Avro exports, CSV hotel lists, Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# Spark's built-in Avro source, addressed by class name: the short name ``avro`` is
# only registered when the spark-avro package is on the classpath.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# How a missing value is written in CSV files.
NULL_TEXT = r"\N"

# Hotel lists arrive as CSV with a header row; every column is read as text so
# that coordinates such as ``NA`` survive for validation.
HOTEL_CSV_SCHEMA = StructType([
    StructField(name, StringType()) for name in
    ("id", "name", "country", "city", "address", "latitude", "longitude")
])


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Avro files (a folder or a glob) with the schema embedded in the files."""
    return spark.read.format(AVRO_FORMAT).load(path)


def write_avro(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.format(AVRO_FORMAT).mode(mode).save(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             header: bool = True) -> DataFrame:
    """CSV files with a header row. With a schema nothing is inferred; without one,
    types are inferred in an extra pass over the data. NULL is written ``NULL_TEXT``, so empty
    text stays text. Values may hold line breaks, which is why one task reads a whole file."""
    reader = (spark.read.option("header", header).option("multiLine", True)
              .option("nullValue", NULL_TEXT).option("escape", '"'))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_hotels_csv(spark: SparkSession, path: str) -> DataFrame:
    """The hotel list: text columns, ``id`` as bigint."""
    df = read_csv(spark, path, HOTEL_CSV_SCHEMA)
    return df.withColumn("id", df["id"].try_cast("bigint"))


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV with a header row. Spaces around values are kept (the writer trims them
    by default), so text round-trips unchanged."""
    (df.write.mode(mode).option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", NULL_TEXT).option("emptyValue", "").option("escape", '"').option("quoteAll", True)
     .csv(path))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet with partition discovery (``year=/month=/`` folders become columns)."""
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: tuple[str, ...] = ()) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
