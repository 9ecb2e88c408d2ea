"""Text sinks: tab-separated lines, optionally routed to one folder per value.

Writers are the only actions in the library. They replace the output folder
(``mode("overwrite")``), which makes a rerun idempotent, and they refuse an
output folder that would overwrite one of the job's own inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_text(col: Column | str, dtype: T.DataType | None = None,
            list_sep: str = ",") -> Column:
    """Render a column as text; arrays are joined, NULL becomes empty text.

    ``concat_ws`` skips NULL arguments, which would shift later columns, so
    every column is coalesced to the empty string first.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, T.ArrayType):
        if isinstance(dtype.elementType, T.StructType):
            names = [f.name for f in dtype.elementType.fields]
            c = F.array_join(
                F.transform(c, lambda x: F.concat_ws(":", *[x[n].cast("string") for n in names])),
                list_sep)
        else:
            c = F.array_join(c.cast("array<string>"), list_sep)
    return F.coalesce(c.cast("string"), F.lit(""))


def text_column(df: DataFrame, cols: Sequence[str | Column], sep: str = "\t",
                list_sep: str = ",") -> Column:
    """One string column holding ``cols`` joined by ``sep``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    rendered = [as_text(c, types.get(c) if isinstance(c, str) else None, list_sep)
                for c in cols]
    return F.concat_ws(sep, *rendered)


def check_output(output: str, inputs: Sequence[str] = ()) -> None:
    """Refuse an output folder equal to, or containing, an input path."""
    out = output.rstrip("/")
    for path in inputs:
        p = path.removeprefix("text:").rstrip("/")
        if p == out or p.startswith(out + "/"):
            raise ValueError(f"output {output!r} would overwrite input {path!r}")


def write_text(df: DataFrame, output: str, cols: Sequence[str | Column] | None = None,
               sep: str = "\t", list_sep: str = ",", inputs: Sequence[str] = (),
               single_file: bool = False) -> None:
    """Write ``cols`` (default: all columns) as ``sep``-joined text lines."""
    check_output(output, inputs)
    cols = list(cols or df.columns)
    out = df.select(text_column(df, cols, sep, list_sep).alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").text(output)


def write_routed(df: DataFrame, output: str, route: str,
                 cols: Sequence[str | Column], sep: str = "\t", list_sep: str = ",",
                 inputs: Sequence[str] = ()) -> None:
    """Write text lines into one sub-folder per value of ``route``.

    The rows land in ``<output>/<route>=<value>/``. A NULL route value goes to
    Spark's default partition folder. The writer sorts each task's rows by the
    route, so the number of open files stays at one per task.
    """
    check_output(output, inputs)
    out = df.select(F.col(route), text_column(df, list(cols), sep, list_sep).alias("value"))
    out.write.mode("overwrite").partitionBy(route).text(output)


# What to do with lines that do not parse: write them to a side output, drop
# them, or stop the job before anything is written.
ON_BAD = ("reject", "drop", "fail")


def check_rejects(rejects: DataFrame, on_bad: str = "reject") -> None:
    """Stop with an example line when ``on_bad`` is ``fail`` and a line was rejected."""
    if on_bad not in ON_BAD:
        raise ValueError(f"on_bad must be one of {ON_BAD}, got {on_bad!r}")
    if on_bad == "fail":
        bad = rejects.select("path", "offset", "line").limit(1).collect()
        if bad:
            raise ValueError(f"unparsable line {bad[0].path}:{bad[0].offset}: {bad[0].line!r}")


def write_rejects(rejects: DataFrame, output: str, on_bad: str = "reject") -> None:
    """Write rejected lines to ``<output>/_rejects`` as ``path TAB offset TAB line``.

    Readers skip folders whose name starts with an underscore, so the side
    output never mixes with the result.
    """
    if on_bad == "reject":
        write_text(rejects.select("path", "offset", "line"), f"{output.rstrip('/')}/_rejects")


def write_with_rejects(result: DataFrame, rejects: DataFrame | None, output: str,
                       cols: Sequence[str | Column], sep: str = "\t",
                       inputs: Sequence[str] = (), route: str | None = None,
                       on_bad: str = "reject") -> None:
    """Write the result and, beside it, the rejected lines (see :func:`write_rejects`).

    With ``on_bad="fail"`` the job stops before writing if any line was
    rejected; with ``"drop"`` rejected lines are left out silently.
    """
    if rejects is not None:
        check_rejects(rejects, on_bad)
    if route:
        write_routed(result, output, route, cols, sep, inputs=inputs)
    else:
        write_text(result, output, cols, sep, inputs=inputs)
    if rejects is not None:
        write_rejects(rejects, output, on_bad)
