"""Reading numbers out of request field texts, as Column expressions.

Two readers exist because clients and the web form disagree:

* ``parse_number`` accepts a whole trimmed text as a number: sign, digits
  (any Unicode decimal digits, single underscores between digits), optional
  fraction and exponent, ``inf``/``infinity`` in any case, and the texts
  ``true``/``false`` as 1 and 0. ``nan`` and anything else is not a number.
* ``parse_leading_number`` reads the longest leading decimal number of the
  trimmed text in ASCII digits, or ``Infinity``, the way a browser form does.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _unicode_digit_map() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit and its ASCII value, derived from the Unicode tables."""
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        val = unicodedata.decimal(ch, None)
        if val is not None:
            src.append(ch)
            dst.append(str(val))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _unicode_digit_map()

# Every Unicode white-space character, derived from the Unicode tables.
WHITESPACE = "".join(chr(cp) for cp in range(sys.maxunicode + 1) if chr(cp).isspace())

_D = "[0-9](?:_?[0-9])*"
# A whole-text decimal number in ASCII digits, underscores allowed between digits.
NUMBER_PATTERN = rf"^[+-]?(?:{_D}(?:\.(?:{_D})?)?|\.{_D})(?:[eE][+-]?{_D})?$"
INFINITY_PATTERN = r"(?i)^([+-]?)inf(?:inity)?$"
# The longest leading decimal number or Infinity, as a browser reads it.
LEADING_PATTERN = r"^([+-]?(?:Infinity|(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?))"


def trim_space(text: Column) -> Column:
    """Removes Unicode white space at both ends."""
    return F.btrim(text, F.lit(WHITESPACE))


def ascii_digits(text: Column) -> Column:
    """Replaces every Unicode decimal digit by its ASCII digit."""
    return F.translate(text, _DIGITS_FROM, _DIGITS_TO)


def _any_number(text: Column) -> Column:
    """The number of a text that may have white space, other digits, underscores or words."""
    t = ascii_digits(trim_space(text))
    inf = F.regexp_extract(t, INFINITY_PATTERN, 1)
    return (
        F.when(text == "true", F.lit(1.0))
        .when(text == "false", F.lit(0.0))
        .when(t.rlike(INFINITY_PATTERN), F.when(inf == "-", F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
        .when(t.rlike(NUMBER_PATTERN), F.regexp_replace(t, "_", "").try_cast("double"))
    )


def parse_number(text: Column) -> Column:
    """The number a field text holds, or NULL when it is absent or not a number.

    Plain ASCII numbers (digits, point and minus only) take a cast without any regular
    expression. Every other text takes the full reading, as a function of an array: written
    out for each field it makes one generated method that is too long for the JVM to compile.
    """
    plain = text.try_cast("double")
    return (
        F.when(text.isNull(), F.lit(None).cast("double"))
        .when((F.translate(text, "0123456789.-", "") == "") & plain.isNotNull(), plain)
        .otherwise(F.get(F.transform(F.array(text), _any_number), F.lit(0)))
    )


def parse_leading_number(text: Column) -> Column:
    """The leading number of a trimmed text, as a browser form parses it; NULL when there is none."""
    lead = F.regexp_extract(trim_space(text), LEADING_PATTERN, 1)
    return (
        F.when(text.isNull() | (lead == ""), F.lit(None).cast("double"))
        .when(lead.endswith("Infinity"), F.when(lead.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
        .otherwise(lead.try_cast("double"))
    )


def nan_to_null(c: Column) -> Column:
    """Turns NaN into NULL so that range tests treat both as missing."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)
