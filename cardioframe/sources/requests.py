"""Scoring requests: JSON bodies turned into the eleven raw field texts.

Field values are kept as text so bad values survive to validation. A JSON
string gives its decoded content; a JSON number gives its literal exactly
as written (Spark's JSON reader would re-print ``70.50`` as ``70.5``, so
number literals are read from the body text); ``true``/``false`` stay as
those words; an absent key or JSON null gives NULL. Keys match
case-sensitively and a repeated key keeps its last value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardioframe.schema import REQUEST_FIELDS
from cardioframe.sources.tables import read_table

_BODY_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in REQUEST_FIELDS])
_FRAME_SCHEMA = T.StructType([T.StructField("body", T.ArrayType(_BODY_SCHEMA)), T.StructField("end", T.IntegerType())])


def _last_token(payload: Column, field: str) -> Column:
    """Start of the last value given for a key: a whole number literal, or its first character.

    The pattern starts with the quoted key, so each scan is a fast literal
    search through the body. As a function of an array it keeps the fields out of
    one generated method, which would be too long for the JVM to compile.
    """
    pattern = rf'"{field}"\s*:\s*(-?[0-9][-+.0-9eE]*|\S)'
    found = F.transform(F.array(payload), lambda body: F.try_element_at(F.regexp_extract_all(body, F.lit(pattern), F.lit(1)), F.lit(-1)))
    return F.get(found, F.lit(0))


def parse_payload(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Adds ``malformed`` and one text column per request field.

    The body is parsed once by Spark's JSON reader; the body text is
    scanned for a key only when the parsed value may have been re-printed.
    The results are kept as columns so later expressions reference them
    instead of re-reading the text.
    """
    # The JSON reader stops after the first value. With a frame around the body, text that
    # follows its closing brace breaks the frame or hides its end.
    framed = F.from_json(
        F.concat(F.lit('{"body":['), F.col(payload), F.lit('],"end":1}')), _FRAME_SCHEMA,
        {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    staged = df.withColumn("_framed", framed)
    whole = F.col("_framed.end").isNotNull() & (F.size("_framed.body") == 1)
    staged = staged.withColumn("_body", F.when(whole, F.get("_framed.body", F.lit(0)))).drop("_framed")
    # Only a fraction, an exponent, an overflow or a negative zero can be re-printed
    # differently from the body, so the body is scanned for a field's literal only
    # when its parsed text shows one of them.
    toks = {}
    for f in REQUEST_FIELDS:
        txt = F.col(f"_body.{f}")
        reprinted = (F.length(F.translate(txt, '.eE"', "")) < F.length(txt)) | (txt == "0")
        toks[f"_tok_{f}"] = F.when(reprinted, _last_token(F.col(payload), f))
    staged = staged.withColumns(toks)
    malformed = F.col("_body").isNull()
    cols = {"malformed": malformed}
    for f in REQUEST_FIELDS:
        tok = F.col(f"_tok_{f}")
        cols[f] = (
            F.when(malformed, F.lit(None).cast("string"))
            # A key of the same name inside a nested object has another value.
            .when(tok.rlike("^-?[0-9]") & (tok.try_cast("double") == F.col(f"_body.{f}").try_cast("double")), tok)
            .otherwise(F.col(f"_body.{f}"))
        )
    return staged.withColumns(cols).drop("_body", *[f"_tok_{f}" for f in REQUEST_FIELDS])


REQUEST_COLUMNS = ["request_id", "site_id", "channel", "sent_at", "received_at", "malformed", *REQUEST_FIELDS]


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per request_id: the earliest delivery, with its parsed fields.

    Bodies and field numbers are parsed before the shuffle, so only short
    texts and numbers travel, and later rule checks reference plain
    columns; partial aggregation collapses repeated deliveries map-side.
    The numbers are kept as ``_num_<field>`` columns.
    """
    from cardioframe.operators.validation import num, with_numbers

    parsed = with_numbers(parse_payload(log))
    keep = ["site_id", "channel", "sent_at", "received_at", "malformed", *REQUEST_FIELDS, *[num(f) for f in REQUEST_FIELDS]]
    first = parsed.groupBy("request_id").agg(
        F.min_by(F.struct(*keep), F.col("received_at")).alias("r")
    )
    return first.select("request_id", *[F.col(f"r.{c}").alias(c) for c in keep])


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request log of a tables folder, one row per request with field texts and numbers."""
    return distinct_requests(read_table(spark, tables_dir, "requests"))


def read_request_bodies(spark: SparkSession, path: str) -> DataFrame:
    """Request bodies stored as JSON lines, one request per line, as field texts.

    Each line is kept as text so bad values survive to validation; a line's
    own ``request_id`` key, when present, becomes the request id.
    """
    lines = spark.read.text(path).withColumnRenamed("value", "payload")
    ids = F.from_json(F.col("payload"), "request_id long").getField("request_id")
    return parse_payload(lines.withColumn("request_id", ids)).drop("payload")
