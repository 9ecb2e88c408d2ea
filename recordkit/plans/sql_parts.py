"""Fragments of the DuckDB reference SQL that restate the jobs' parsing rules.

The reference queries (the ``*_SQL`` constants beside each job) are written
for DuckDB over the same Parquet tables registered as views under their table
names; tests run them and compare with the Spark results.
"""

# Distinct lines of a landing table: rows sharing path and offset count once.
def distinct_lines(table: str) -> str:
    return (f'select path, "offset", any_value(line) as line, min(landed_at) as landed_at '
            f'from {table} group by path, "offset"')


# Tokens: maximal runs of characters other than space, tab, LF, CR and FF.
TOKENS = r"regexp_extract_all(line, '[^ \t\n\r\f]+')"

# Fields: trailing whitespace removed, then split at whitespace runs.
FIELDS = (r"string_split_regex(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), "
          r"'[ \t\n\x0B\f\r]+')")


def parse_int(expr: str, sql_type: str = "integer") -> str:
    """Strict signed decimal integer, NULL when malformed or out of range."""
    return f"(case when regexp_full_match({expr}, '[+-]?[0-9]+') then try_cast({expr} as {sql_type}) end)"


def parse_double(expr: str) -> str:
    """Strict decimal number with optional fraction and exponent."""
    return (f"(case when regexp_full_match({expr}, "
            r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"then try_cast({expr} as double) end)")


def file_name(expr: str = "path") -> str:
    return f"regexp_extract({expr}, '([^/]*)$', 1)"
