"""Column expressions shared by the jobs. They are built from Spark SQL
functions and stay inside whole-stage code generation; the one exception is
Unicode NFC normalisation of names, an Arrow-batched helper."""

from gridcast.functions.text import (
    parse_number, parse_whole, strip_control, NUMBER_PATTERN, INTEGER_PATTERN,
)
from gridcast.functions.urls import url_param, url_week, category_from_url
