"""Validation of request field texts under three rule profiles.

Each profile reports only the first failure, as ``error_field`` and
``error_code``; a valid request has both NULL. The checks are an ordered
list of (field, code, condition) evaluated as one ``CASE`` expression. Each field text is parsed once into a column that
the checks then reference, which keeps the generated code small.

* ``api``: the service's rules: presence, then per field numeric reading,
  range or domain, with the pressure order straight after ``ap_lo``.
* ``form``: the web form's rules: presence, leading-number reading of the
  measures, their ranges, pressure order, then a BMI range.
* ``model``: the scorer's wider rules, where absent fields take defaults.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardioframe.functions.numbers import parse_leading_number, parse_number, trim_space
from cardioframe.schema import REQUEST_FIELDS

MEASURE_FIELDS = ["age_years", "height", "weight", "ap_hi", "ap_lo"]

# Inclusive ranges of the measures, per profile.
API_RANGES = {"age_years": (18, 100), "height": (100, 250), "weight": (30, 200), "ap_hi": (80, 250), "ap_lo": (40, 150)}
FORM_RANGES = {"age_years": (0, 100), "height": (100, 250), "weight": (30, 200), "ap_hi": (80, 250), "ap_lo": (40, 150)}
MODEL_RANGES = {"age_years": (0, 120), "height": (50, 300), "weight": (20, 300), "ap_hi": (50, 300), "ap_lo": (30, 200)}
FORM_BMI_RANGE = (10, 60)

# Allowed integer codes of the categorical fields.
CODE_DOMAINS = {"gender": (1, 2), "cholesterol": (1, 2, 3), "gluc": (1, 2, 3),
                "smoke": (0, 1), "alco": (0, 1), "active": (0, 1)}

# The scorer's value for an absent field.
MODEL_DEFAULTS = {"age_years": 50.0, "gender": 1.0, "height": 165.0, "weight": 70.0, "ap_hi": 120.0, "ap_lo": 80.0,
                  "cholesterol": 1.0, "gluc": 1.0, "smoke": 0.0, "alco": 0.0, "active": 1.0}

_ERROR_TYPE = "struct<error_field:string,error_code:string>"


def num(field: str) -> str:
    """Name of the column holding a field's number as ``parse_number`` reads it."""
    return f"_num_{field}"


def lead(field: str) -> str:
    """Name of the column holding a measure's leading number as a form reads it."""
    return f"_lead_{field}"


def with_numbers(df: DataFrame) -> DataFrame:
    """Adds each field's number (NULL when absent or unreadable), parsed once."""
    if num(REQUEST_FIELDS[0]) in df.columns:
        return df
    return df.withColumns({num(f): parse_number(F.col(f)) for f in REQUEST_FIELDS})


def first_failure(checks: list[tuple[str, str, Column]]) -> Column:
    """Struct of the first (field, code) whose condition is true, else NULL."""
    failure = F
    for field, code, cond in checks:
        failure = failure.when(cond, F.struct(F.lit(field).alias("error_field"), F.lit(code).alias("error_code")))
    return failure.otherwise(F.lit(None).cast(_ERROR_TYPE))


def _absent(text: Column) -> Column:
    return text.isNull() | (text == "")


def _out_of_range(v: Column, lo: float, hi: float) -> Column:
    return (v < lo) | (v > hi)


def _out_of_domain(v: Column, allowed) -> Column:
    return ~v.isin(*[float(a) for a in allowed])


def _required_checks() -> list[tuple[str, str, Column]]:
    return [(f, "missing", _absent(F.col(f))) for f in REQUEST_FIELDS]


def _value_checks(values: dict[str, Column], present: dict[str, Column], ranges: dict) -> list[tuple[str, str, Column]]:
    checks = []
    for f in REQUEST_FIELDS:
        v = values[f]
        checks.append((f, "not_numeric", present[f] & v.isNull()))
        if f in ranges:
            checks.append((f, "out_of_range", _out_of_range(v, *ranges[f])))
        else:
            checks.append((f, "out_of_domain", _out_of_domain(v, CODE_DOMAINS[f])))
        if f == "ap_lo":
            checks.append(("ap_lo", "pressure_order", values["ap_lo"] >= values["ap_hi"]))
    return checks


def api_error() -> Column:
    """First failure under the service's rules; needs ``with_numbers`` columns."""
    values = {f: F.col(num(f)) for f in REQUEST_FIELDS}
    present = {f: F.col(f).isNotNull() for f in REQUEST_FIELDS}
    return first_failure(_required_checks() + _value_checks(values, present, API_RANGES))


def model_values() -> dict[str, Column]:
    """Field values with the scorer's defaults for absent fields; NULL when present but unreadable."""
    return {f: F.when(F.col(f).isNull(), F.lit(MODEL_DEFAULTS[f])).otherwise(F.col(num(f))) for f in REQUEST_FIELDS}


def model_error() -> Column:
    """First failure under the scorer's rules; needs ``with_numbers`` columns."""
    present = {f: F.lit(True) for f in REQUEST_FIELDS}
    return first_failure(_value_checks(model_values(), present, MODEL_RANGES))


def with_form_numbers(df: DataFrame) -> DataFrame:
    if lead(MEASURE_FIELDS[0]) in df.columns:
        return df
    return df.withColumns({lead(f): parse_leading_number(F.col(f)) for f in MEASURE_FIELDS})


def form_error() -> Column:
    """First failure under the web form's rules; needs ``with_form_numbers`` columns."""
    checks = []
    for f in REQUEST_FIELDS:
        cond = _absent(F.col(f))
        if f in MEASURE_FIELDS:
            cond = cond | (trim_space(F.col(f)) == "")
        checks.append((f, "missing", cond))
    vals = {f: F.col(lead(f)) for f in MEASURE_FIELDS}
    checks += [(f, "not_numeric", vals[f].isNull()) for f in MEASURE_FIELDS]
    checks += [(f, "out_of_range", _out_of_range(vals[f], *FORM_RANGES[f])) for f in MEASURE_FIELDS]
    checks.append(("ap_lo", "pressure_order", vals["ap_lo"] >= vals["ap_hi"]))
    metres = vals["height"] / 100
    bmi = F.try_divide(vals["weight"], metres * metres)
    checks.append(("weight", "bmi_range", bmi.isNull() | _out_of_range(bmi, *FORM_BMI_RANGE)))
    return first_failure(checks)


def _split(df: DataFrame, error: Column, prefix: str = "") -> DataFrame:
    return df.withColumn("_err", error).withColumns(
        {f"{prefix}error_field": F.col("_err.error_field"), f"{prefix}error_code": F.col("_err.error_code")}
    ).drop("_err")


def with_api_error(df: DataFrame) -> DataFrame:
    """Adds the service's first failure as ``error_field`` and ``error_code``."""
    return _split(with_numbers(df), api_error())


def check_required(df: DataFrame) -> DataFrame:
    """The first absent or empty required field of each request."""
    return _split(df, first_failure(_required_checks())).select("request_id", "error_field", "error_code")


def coerce_numeric(df: DataFrame) -> DataFrame:
    """The eleven field texts read as numbers, and the first present field that is not one."""
    df = with_numbers(df)
    bad = F.coalesce(*[F.when(F.col(f).isNotNull() & F.col(num(f)).isNull(), F.lit(f)) for f in REQUEST_FIELDS])
    return df.select("request_id", *[F.col(num(f)).alias(f) for f in REQUEST_FIELDS], bad.alias("first_bad_field"))


def validate_api(df: DataFrame) -> DataFrame:
    return with_api_error(df).select("request_id", "error_field", "error_code")


def validate_form(df: DataFrame) -> DataFrame:
    return _split(with_form_numbers(df), form_error()).select("request_id", "error_field", "error_code")


def validate_model_input(df: DataFrame) -> DataFrame:
    return _split(with_numbers(df), model_error()).select("request_id", "error_field", "error_code")


def fill_defaults(df: DataFrame) -> DataFrame:
    """Field values with defaults for absent fields, and how many defaults each request used."""
    df = with_numbers(df)
    vals = model_values()
    used = sum(F.col(f).isNull().cast("int") for f in REQUEST_FIELDS)
    return df.select("request_id", *[vals[f].alias(f) for f in REQUEST_FIELDS], used.cast("int").alias("defaulted"))


def profile_codes(df: DataFrame) -> DataFrame:
    """Each request's outcome under the three profiles, 'ok' when it passes."""
    df = with_form_numbers(with_numbers(df))
    return df.select(
        "request_id",
        F.coalesce(api_error().getField("error_code"), F.lit("ok")).alias("api_code"),
        F.coalesce(form_error().getField("error_code"), F.lit("ok")).alias("form_code"),
        F.coalesce(model_error().getField("error_code"), F.lit("ok")).alias("model_code"),
    )
