"""Loading extract files delivered as CSV text, one row per line.

Input: a table of ``file_name``, ``line_number`` and ``line``.  Each file's
first line is its header (CamelCase or snake_case names, maybe behind a
byte-order mark); blank lines are skipped; a trailing carriage return is
ignored.  Fields are split on commas outside double quotes and map to the 35
extract columns by position.  ``NA`` or an empty field is NULL.

A data line is accepted when it has exactly 35 fields and every integer
field is an optional minus sign plus digits within the column's range;
otherwise it goes to the quarantine with the reason ``field_count`` or
``bad_integer``.  Everything runs as column expressions on the executors;
lines of one file need not be in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffscope.functions.text import snake_case
from staffscope.sources.tables import EXTRACT_COLUMNS, EXTRACT_NAMES

BOM = "\ufeff"
# A comma followed by an even number of double quotes up to the end of the line.
SPLIT_OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _clean(line: Column) -> Column:
    """The line without a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, f"^{BOM}", ""), "\r$", "")


def _unquote(f: Column) -> Column:
    """A field without its surrounding quotes (doubled quotes undone); ``NA`` or empty gives NULL."""
    quoted = f.rlike(r'^".*"$') & (F.length(f) >= 2)
    inner = F.when(quoted, F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f)
    return F.when((inner == "NA") | (inner == ""), F.lit(None).cast("string")).otherwise(inner)


def _integer_ok(v: Column, kind: Column) -> Column:
    """NULL, or digits with an optional minus sign that fit the column's integer type."""
    fits = F.when(kind == "int", v.try_cast("int").isNotNull()).when(kind == "bigint", v.try_cast("bigint").isNotNull())
    return v.isNull() | (kind == "string") | (v.rlike(r"^-?[0-9]+$") & fits)


def split_lines(lines: DataFrame) -> DataFrame:
    """Data lines of every file with their fields; headers and blank lines removed.

    Columns: ``file_name``, ``line_number``, ``line`` (original text),
    ``_fields`` (raw split fields) and ``_is_header``.
    """
    first = lines.groupBy("file_name").agg(F.min("line_number").alias("_first"))
    clean = _clean(F.col("line"))
    out = lines.join(first, "file_name").select(
        "file_name",
        "line_number",
        "line",
        clean.alias("_clean"),
        (F.col("line_number") == F.col("_first")).alias("_is_header"),
    )
    return out.select("*", F.split("_clean", SPLIT_OUTSIDE_QUOTES, -1).alias("_fields"))


def missing_headers(split: DataFrame) -> DataFrame:
    """Files whose first line is not a header of the 35 extract columns."""
    headers = split.where("_is_header").select(
        "file_name", F.transform("_fields", lambda f: snake_case(F.trim(f))).alias("_names")
    )
    expected = F.array(*[F.lit(n) for n in EXTRACT_NAMES])
    return headers.where(~(F.col("_names") == expected)).select("file_name")


def parse_fields(split: DataFrame) -> DataFrame:
    """Data lines with typed columns and a ``reason`` (NULL when the line is accepted).

    Each line is split and unquoted once into ``_vals``; validation is one
    array expression over it, so no per-column copy of the split is made.
    """
    data = split.where(~F.col("_is_header") & ~F.col("_clean").rlike(r"^\s*$"))
    kinds = F.array(*[F.lit(kind) for _, kind in EXTRACT_COLUMNS])
    vals = data.select(
        "file_name", "line_number", "line", F.size("_fields").alias("_nf"), F.transform("_fields", _unquote).alias("_vals")
    )
    bad = F.exists(F.zip_with("_vals", kinds, lambda v, k: ~_integer_ok(v, k)), lambda b: b)
    reason = F.when(F.col("_nf") != len(EXTRACT_COLUMNS), "field_count").when(bad, "bad_integer")
    checked = vals.select("file_name", "line_number", "line", "_vals", reason.alias("reason"))
    typed = [
        F.try_element_at("_vals", F.lit(i + 1)).try_cast(kind).alias(name) for i, (name, kind) in enumerate(EXTRACT_COLUMNS)
    ]
    return checked.select("file_name", "line_number", "line", "reason", *typed)


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Accepted lines of ``parse_fields`` output: 35 typed columns plus file_name and line_number."""
    return parsed.where(F.col("reason").isNull()).select(*EXTRACT_NAMES, "file_name", "line_number")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Rejected lines of ``parse_fields`` output with their reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_number", "line", "reason")


def load_typed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows with the 35 typed columns plus file_name and line_number, rejected lines)."""
    parsed = parse_fields(split_lines(lines))
    return accepted_rows(parsed), rejected_lines(parsed)


def load_inferred(lines: DataFrame) -> DataFrame:
    """Extract files read with header names in snake_case and types inferred from the values.

    Column names come from a header line; a column is ``int`` when every
    non-NULL value is an integer within int range, ``bigint`` within long
    range, ``double`` when every value is a number, else ``string``.  Lines
    without exactly as many fields as the header cannot be read: they keep their
    text in ``unread_line`` and have no other values.  One aggregate pass
    decides the types.
    """
    split = split_lines(lines)
    header = split.where("_is_header").orderBy("file_name").select("_fields").first()
    if header is None:
        raise ValueError("no header line found")
    names = [n for n in split.sparkSession.createDataFrame([(header[0],)], "f array<string>").select(
        F.transform("f", lambda x: snake_case(F.trim(x))).alias("n")).first()[0]]
    data = split.where(~F.col("_is_header") & ~F.col("_clean").rlike(r"^\s*$"))
    readable = F.size("_fields") == len(names)
    vals = data.select(F.when(readable, F.transform("_fields", _unquote)).alias("_vals"), F.when(~readable, F.col("line")).alias("unread_line"))
    raw = vals.select(*[F.try_element_at("_vals", F.lit(i + 1)).alias(n) for i, n in enumerate(names)], "unread_line")
    checks = []
    for n in names:
        v = F.col(n)
        checks += [
            F.count_if(v.isNotNull() & ~(v.rlike(r"^-?[0-9]+$") & v.try_cast("int").isNotNull())).alias(f"{n}__int"),
            F.count_if(v.isNotNull() & ~(v.rlike(r"^-?[0-9]+$") & v.try_cast("bigint").isNotNull())).alias(f"{n}__long"),
            F.count_if(v.isNotNull() & v.try_cast("double").isNull()).alias(f"{n}__num"),
        ]
    flags = raw.agg(*checks).first()
    cols = []
    for n in names:
        if flags[f"{n}__int"] == 0:
            cols.append(F.col(n).try_cast("int").alias(n))
        elif flags[f"{n}__long"] == 0:
            cols.append(F.col(n).try_cast("bigint").alias(n))
        elif flags[f"{n}__num"] == 0:
            cols.append(F.col(n).try_cast("double").alias(n))
        else:
            cols.append(F.col(n))
    return raw.select(*cols, "unread_line")
