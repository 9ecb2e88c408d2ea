"""Sources: landing tables of text lines and parsers for their record layouts."""

from recordkit.sources.byte_lines import read_line_files
from recordkit.sources.landing import (
    LANDING_SCHEMA, delivered_lines, distinct_lines, read_landing, read_lines, read_table, table_path,
)
from recordkit.sources.text import (
    Slice, fields_of, ingest_files, read_delimited, read_fixed_width, read_key_value, read_tagged,
    read_text_files,
)

__all__ = [
    "LANDING_SCHEMA", "Slice", "delivered_lines", "distinct_lines", "fields_of", "ingest_files", "read_delimited",
    "read_fixed_width", "read_key_value", "read_landing", "read_line_files", "read_lines", "read_table",
    "read_tagged", "read_text_files", "table_path",
]
