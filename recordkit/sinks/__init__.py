"""Sinks: text output, routed text output and side outputs for rejects."""

from recordkit.sinks.files import write_line_files
from recordkit.sinks.text import (
    ON_BAD, as_text, check_output, check_rejects, text_column, write_rejects, write_routed,
    write_text, write_with_rejects,
)

__all__ = ["ON_BAD", "as_text", "check_output", "check_rejects", "text_column", "write_line_files", "write_rejects",
           "write_routed", "write_text", "write_with_rejects"]
