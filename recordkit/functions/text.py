"""Column expressions for text lines: tokens, fields, file names and keys.

Everything here returns a ``Column`` built from Spark's own functions, so it
runs inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: space, tab, line feed, carriage return and form feed.
# A no-break space is not a separator.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"
TOKEN_SEPARATORS = r"[ \t\n\r\f]+"

# Field separators for "split at whitespace runs": space, tab, line feed,
# vertical tab, form feed and carriage return.
FIELD_SEPARATORS = r"[ \t\n\x0B\f\r]+"
TRAILING_FIELD_SEPARATORS = r"[ \t\n\x0B\f\r]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line: Column | str) -> Column:
    """Array of the maximal runs of non-separator characters, in line order."""
    return F.regexp_extract_all(_col(line), F.lit(TOKEN_PATTERN), 0)


def strip_trailing(line: Column | str, pattern: str = TRAILING_FIELD_SEPARATORS) -> Column:
    """Remove trailing separators only; a leading separator is kept."""
    return F.regexp_replace(_col(line), pattern, "")


def split_fields(line: Column | str, separator: str = FIELD_SEPARATORS,
                 trailing: str = TRAILING_FIELD_SEPARATORS) -> Column:
    """Split a line the way a whitespace-delimited record is read.

    Trailing separators are dropped first, so ``"a b "`` has two fields, while
    a leading separator yields an empty first field (``" a b"`` has three).
    An empty line gives one empty field.
    """
    return F.split(strip_trailing(line, trailing), separator)


def split_literal(line: Column | str, separator: str) -> Column:
    """Split at a literal multi-character separator, dropping trailing empties.

    ``"a<tab>b<tab>"`` with separator ``<tab>`` gives ``["a", "b"]``.
    """
    quoted = _regex_quote(separator)
    return F.split(F.regexp_replace(_col(line), rf"(?:{quoted})+\z", ""), quoted)


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def field(parts: Column, index: int) -> Column:
    """1-based field of a split array, NULL when absent (never raises)."""
    return F.get(parts, index - 1)


def file_name(path: Column | str) -> Column:
    """The last ``/``-separated part of a path."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


# Characters whose locale-independent lower case, taken one code point at a
# time, differs from Java's string lower-casing: capital I with dot above
# (which Java expands to two code points) and capital sigma (which Java turns
# into a final sigma at the end of a word).
PER_CODE_POINT_LOWER = {"\u0130": "i", "\u03a3": "\u03c3"}


def lower_code_points(text: Column | str) -> Column:
    """Lower-case each code point on its own, independent of locale and context."""
    src = "".join(PER_CODE_POINT_LOWER)
    dst = "".join(PER_CODE_POINT_LOWER.values())
    return F.lower(F.translate(_col(text), src, dst))


def sorted_code_points(text: Column | str) -> Column:
    """The characters of a string sorted by code point and joined back.

    Splitting on the empty pattern yields one element per code point, so
    characters above U+FFFF stay whole.
    """
    chars = F.split(_col(text), "")
    return F.array_join(F.array_sort(chars), "")


def utf8_length(text: Column | str) -> Column:
    """Length of a string in UTF-8 bytes."""
    return F.octet_length(_col(text))
