"""JSON message codecs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def body_text(col: str = "body") -> Column:
    """A binary message body as UTF-8 text."""
    return F.col(col).cast("string")


def decode_json(df: DataFrame, body_col: str, schema: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Parse the JSON body into the schema's fields as top-level columns.

    Parsing is permissive: keys match case-sensitively, unknown keys are
    ignored, a value that does not fit its type is NULL on its own, and a body
    that is not valid JSON yields all-NULL fields. ``keep`` columns are kept in
    front.
    """
    parsed = F.from_json(body_text(body_col), schema)
    return df.select(*[F.col(c) for c in keep], parsed.alias("_msg")).select(
        *[F.col(c) for c in keep], *[F.col(f"_msg.{f.name}").alias(f.name) for f in schema.fields])


def is_valid_json(col: str | Column) -> Column:
    """True when the text is one JSON value and nothing else. Repeated keys are allowed.

    Spark's parser stops behind the first value. So the text is parsed as the only item of a list and
    again as the only value of an object: text behind the value can close or continue one of them, never both.
    """
    c = F.col(col) if isinstance(col, str) else col
    parses = lambda text, schema: F.from_json(text, schema, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}).isNotNull()
    listed, named = F.concat(F.lit("["), c, F.lit("]")), F.concat(F.lit('{"value":'), c, F.lit("}"))
    return parses(listed, "array<string>") & parses(named, "map<string,string>")


def encode_json(df: DataFrame, cols: Sequence[str], out: str = "body") -> DataFrame:
    """One JSON object per row with ``cols`` in order; NULL fields are written as ``null``."""
    return df.withColumn(out, F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}))
