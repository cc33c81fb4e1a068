"""Plain-Python readings of request bodies and rules, used to check the Spark jobs."""

from __future__ import annotations

import json
import re

FIELDS = ["age_years", "gender", "height", "weight", "ap_hi", "ap_lo", "cholesterol", "gluc", "smoke", "alco", "active"]
API = {"age_years": (18, 100), "height": (100, 250), "weight": (30, 200), "ap_hi": (80, 250), "ap_lo": (40, 150)}
FORM = {"age_years": (0, 100), "height": (100, 250), "weight": (30, 200), "ap_hi": (80, 250), "ap_lo": (40, 150)}
MODEL = {"age_years": (0, 120), "height": (50, 300), "weight": (20, 300), "ap_hi": (50, 300), "ap_lo": (30, 200)}
CODES = {"gender": (1, 2), "cholesterol": (1, 2, 3), "gluc": (1, 2, 3), "smoke": (0, 1), "alco": (0, 1), "active": (0, 1)}
DEFAULTS = {"age_years": 50.0, "gender": 1.0, "height": 165.0, "weight": 70.0, "ap_hi": 120.0, "ap_lo": 80.0,
            "cholesterol": 1.0, "gluc": 1.0, "smoke": 0.0, "alco": 0.0, "active": 1.0}


class _Literal(str):
    pass


def field_texts(payload: str):
    """(malformed, {field: text}) of one body."""
    try:
        body = json.loads(payload, parse_float=_Literal, parse_int=_Literal)
    except ValueError:
        return True, {f: None for f in FIELDS}
    if not isinstance(body, dict):
        return True, {f: None for f in FIELDS}
    out = {}
    for f in FIELDS:
        v = body.get(f)
        if v is None:
            out[f] = None
        elif isinstance(v, bool):
            out[f] = "true" if v else "false"
        elif isinstance(v, (str, _Literal)):
            out[f] = str(v)
        else:
            out[f] = json.dumps(v, separators=(",", ":"))
    return False, out


def number(text):
    if text is None:
        return None
    if text == "true":
        return 1.0
    if text == "false":
        return 0.0
    s = text.strip()
    if s.lower().lstrip("+-") == "nan":
        return None
    try:
        return float(s)
    except ValueError:
        return None


_LEAD = re.compile(r"[+-]?(?:Infinity|(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)")


def leading_number(text):
    if text is None:
        return None
    m = _LEAD.match(text.strip())
    if not m:
        return None
    return float(m.group(0).replace("Infinity", "inf"))


def _checks(values, present, ranges):
    for f in FIELDS:
        v = values[f]
        if present[f] and v is None:
            return f, "not_numeric"
        if f in ranges:
            lo, hi = ranges[f]
            if not lo <= v <= hi:
                return f, "out_of_range"
        elif v not in CODES[f]:
            return f, "out_of_domain"
        if f == "ap_lo" and values["ap_lo"] >= values["ap_hi"]:
            return "ap_lo", "pressure_order"
    return None, None


def api_error(texts):
    for f in FIELDS:
        if texts[f] is None or texts[f] == "":
            return f, "missing"
    return _checks({f: number(texts[f]) for f in FIELDS}, {f: True for f in FIELDS}, API)


def model_values(texts):
    return {f: DEFAULTS[f] if texts[f] is None else number(texts[f]) for f in FIELDS}


def model_error(texts):
    vals = model_values(texts)
    for f in FIELDS:
        if vals[f] is None:
            return f, "not_numeric"
        if f in MODEL:
            lo, hi = MODEL[f]
            if not lo <= vals[f] <= hi:
                return f, "out_of_range"
        elif vals[f] not in CODES[f]:
            return f, "out_of_domain"
        if f == "ap_lo" and vals["ap_lo"] >= vals["ap_hi"]:
            return "ap_lo", "pressure_order"
    return None, None


def form_error(texts):
    measures = list(FORM)
    for f in FIELDS:
        t = texts[f]
        if t is None or t == "" or (f in measures and t.strip() == ""):
            return f, "missing"
    vals = {f: leading_number(texts[f]) for f in measures}
    for f in measures:
        if vals[f] is None:
            return f, "not_numeric"
    for f in measures:
        lo, hi = FORM[f]
        if not lo <= vals[f] <= hi:
            return f, "out_of_range"
    if vals["ap_lo"] >= vals["ap_hi"]:
        return "ap_lo", "pressure_order"
    bmi = vals["weight"] / ((vals["height"] / 100) * (vals["height"] / 100))
    if not 10 <= bmi <= 60:
        return "weight", "bmi_range"
    return None, None
