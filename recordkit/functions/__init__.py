"""Column expressions used by the operators and jobs."""

from recordkit.functions.numbers import (
    parse_double, parse_int, parse_long, digits_only, truncating_div,
)
from recordkit.functions.text import (
    TOKEN_PATTERN, FIELD_SEPARATORS, field, file_name, lower_code_points,
    sorted_code_points, split_fields, split_literal, strip_trailing, tokens,
    utf8_length,
)

__all__ = [
    "TOKEN_PATTERN", "FIELD_SEPARATORS", "digits_only", "field", "file_name",
    "lower_code_points", "parse_double", "parse_int", "parse_long",
    "sorted_code_points", "split_fields", "split_literal", "strip_trailing",
    "tokens", "truncating_div", "utf8_length",
]
