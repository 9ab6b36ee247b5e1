"""Reference implementation of the export parsing rules, based on Python's csv module."""

import csv
import io
import math
import re

from cohortsmith.defaults import CORE_COLUMNS, PATIENT_COLUMNS

CORE_HEADERS = [name.upper() for name in CORE_COLUMNS]


def parse_number(field):
    is_number = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", field or "")
    return float(field) if is_number and math.isfinite(float(field)) else None


def infer_column_type(column):
    if not column:
        return "string"
    if all(field and field.lower() in ("true", "false") for field in column):
        return "boolean"
    if all(field and re.fullmatch(r" *[+-]?\d+ *", field) for field in column):
        return "integer"
    return (
        "double"
        if all(f is None or parse_number(f) is not None for f in column)
        else "string"
    )
