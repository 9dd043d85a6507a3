"""JSON message bodies for weather readings: encode, decode and type checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, StringType, StructField,
                               StructType, VariantType)

# The declared schema of one weather reading, in field order.
READING_SCHEMA = StructType([
    StructField("lng", DoubleType()),
    StructField("lat", DoubleType()),
    StructField("avg_tmpr_f", DoubleType()),
    StructField("avg_tmpr_c", DoubleType()),
    StructField("wthr_date", StringType()),
    StructField("year", IntegerType()),
    StructField("month", IntegerType()),
    StructField("day", IntegerType()),
])
READING_FIELDS = [f.name for f in READING_SCHEMA.fields]
NUMBER_FIELDS = ("lng", "lat", "avg_tmpr_f", "avg_tmpr_c")
WHOLE_FIELDS = ("year", "month", "day")
TEXT_FIELDS = ("wthr_date",)


def encode_json(df: DataFrame, columns=None, name: str = "body") -> DataFrame:
    """One JSON object per row; keys whose value is NULL are left out."""
    cols = list(columns or df.columns)
    return df.select(F.to_json(F.struct(*[F.col(c) for c in cols])).alias(name))


def body_text(body: str | Column = "body") -> Column:
    """A message body as UTF-8 text, invalid byte sequences replaced."""
    b = F.col(body) if isinstance(body, str) else body
    return F.make_valid_utf8(b.cast("string"))


SEAL = "_seal"


def _seal(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _listed(text: Column) -> Column:
    """A body as the first of two items of a JSON array, the second holding a hash of the body.

    JSON readers stop at the end of the first value. This way text after it, or a second value,
    breaks the array or changes its length, and a body that ends the array itself keeps the hash out.
    """
    return F.concat(F.lit("["), text, F.lit(f',{{"{SEAL}":"'), _seal(text), F.lit('"}]'))


def decode_reading(body: str | Column = "body", alias: str = "reading") -> Column:
    """Decode a body into the reading struct.

    A missing key or a value of another JSON type makes that field alone NULL; a
    body that is not one JSON object gives all fields NULL. A text field would accept a
    number, so ``wthr_date`` is read with its JSON type and kept only if it is a string.
    """
    held = StructType([StructField(f.name, VariantType() if f.name in TEXT_FIELDS else f.dataType)
                       for f in READING_SCHEMA.fields] + [StructField(SEAL, StringType())])
    text = body_text(body)
    parsed = F.from_json(_listed(text), ArrayType(held), {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    sealed = (F.size(parsed) == 2) & (F.get(parsed, F.lit(1))[SEAL] == _seal(text))
    one = F.when(sealed, F.get(parsed, F.lit(0)))
    fields = []
    for f in READING_SCHEMA.fields:
        value = one.getField(f.name)
        if f.name in TEXT_FIELDS:
            value = F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))
        fields.append(value.alias(f.name))
    return F.struct(*fields).alias(alias)


def _json_type(v: Column, key: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{key}", "variant"))


def decode_problem(body: str | Column = "body") -> Column:
    """Why a body cannot be decoded cleanly, or NULL when it can.

    Problems: bytes that are not valid UTF-8, text that is not a JSON object, and a
    known key whose non-null value has another JSON type (numbers for the
    coordinates and temperatures, whole numbers for the date parts, a string for
    the date). Missing and extra keys are acceptable.
    """
    b = F.col(body) if isinstance(body, str) else body
    text = b.cast("string")
    items = F.try_parse_json(_listed(text))
    item = lambda k: F.variant_get(items, f"$[{k}]", "variant")
    v = item(0)
    sealed = F.try_variant_get(items, f"$[1].{SEAL}", "string") == _seal(text)
    single = F.schema_of_variant(v).startswith("OBJECT") & sealed & item(2).isNull()
    expr = F.when(~F.is_valid_utf8(text), F.lit("invalid utf-8"))
    expr = expr.when(~F.coalesce(single, F.lit(False)), F.lit("not a json object"))
    for key in NUMBER_FIELDS:
        t = _json_type(v, key)
        ok = t.isNull() | t.isin("VOID", "BIGINT", "DOUBLE") | t.startswith("DECIMAL")
        expr = expr.when(~ok, F.lit(f"{key} is not a number"))
    for key in WHOLE_FIELDS:
        t = _json_type(v, key)
        ok = t.isNull() | t.isin("VOID", "BIGINT")
        expr = expr.when(~ok, F.lit(f"{key} is not a whole number"))
    for key in TEXT_FIELDS:
        t = _json_type(v, key)
        ok = t.isNull() | t.isin("VOID", "STRING")
        expr = expr.when(~ok, F.lit(f"{key} is not a string"))
    return expr
