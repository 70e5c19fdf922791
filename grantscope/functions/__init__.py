"""Column expressions: text cleaning, number and date parsing, strict aggregates, formatting."""
from grantscope.functions.parsing import (
    clean_text,
    lenient_date,
    parse_decimal_comma,
    parse_decimal_point,
    valid_decimal_comma,
)
from grantscope.functions.formatting import export_text

__all__ = [
    "clean_text",
    "lenient_date",
    "parse_decimal_comma",
    "parse_decimal_point",
    "valid_decimal_comma",
    "export_text",
]
