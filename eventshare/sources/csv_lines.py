"""Parse CSV lines independently, mapping fields by the header of each line's source file.

Spark's CSV reader maps columns by position, pads short lines and tolerates unclosed quotes. Raw
files need stricter parsing: their schemas drift, and malformed lines must be quarantined.
A field may be double-quoted, with inner quotes doubled; backslashes are literal. Only a line feed
terminates a line. A carriage return is also literal, except before a line feed in a file whose
header ends in CRLF.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventshare.functions.evaluation import evaluate_once

# `pieces` is the line split on quotes, so odd-indexed elements are quoted. Their commas are masked
# as line feeds, which cannot occur in a line, before splitting. An unclosed quote yields null.
_FIELDS = """
    CASE WHEN size(pieces) % 2 = 1 THEN split(
        array_join(
            transform(pieces, (piece, i) -> if(i % 2 = 1, replace(piece, ',', chr(10)), piece)),
            '"'),
        ',')
    END
"""
_UNQUOTE = """
    replace(
        if({0} LIKE '"%"', replace(substr({0}, 2, length({0}) - 2), '""', '"'), {0}), chr(10), ',')
"""
_PROBLEM = """
    CASE
        WHEN line_text = header_line THEN 'header_repeat'
        WHEN header_names IS NULL THEN 'no_header'
        WHEN fields IS NULL THEN 'open_quote'
        WHEN size(fields) != size(header_names) THEN 'wrong_width'
    END
"""


def _strip_carriage_return(line_col: str) -> Column:
    has_trailing_cr = f"is_crlf AND endswith({line_col}, chr(13))"
    return F.expr(
        f"if({has_trailing_cr}, left({line_col}, length({line_col}) - 1), {line_col})"
    )


def _with_fields(df: DataFrame, line_col: str) -> DataFrame:
    split_df = df.withColumn(line_col, _strip_carriage_return(line_col)).withColumn(
        "pieces", F.split(line_col, '"')
    )
    return split_df.withColumn("fields", evaluate_once(F.expr(_FIELDS))).drop("pieces")


def with_header_names(files: DataFrame) -> DataFrame:
    """Add ``is_crlf`` and the lower-cased ``header_names`` (null if the header is unparseable)."""
    files = files.withColumn("is_crlf", F.expr("endswith(header_line, chr(13))"))
    header_names = F.expr(
        f"transform(fields, field -> lower({_UNQUOTE.format('field')}))"
    )
    return (
        _with_fields(files, "header_line")
        .withColumn("header_names", header_names)
        .drop("fields")
    )


def check_lines(lines: DataFrame) -> DataFrame:
    """Validate each line, adding ``fields`` and ``problem`` (null for well-formed lines).

    ``lines`` must have ``line_text`` and its file's columns from :func:`with_header_names`.
    """
    return _with_fields(lines, "line_text").withColumn("problem", F.expr(_PROBLEM))


def parse_lines(
    checked_lines: DataFrame, columns: Sequence[str], *metadata_cols: Column | str
) -> DataFrame:
    """Return each line's ``file_day`` and either a ``values`` or, if malformed, a ``damage`` struct.

    ``values`` holds the requested columns, with null for empty or missing fields. ``damage`` holds
    the line's ``problem``, its ``line_text`` and the ``metadata_cols``.
    """
    field_aliases = [f"field_{index}" for index in range(len(columns))]
    positions = (
        F.array_position("header_names", name.lower()).cast("int") - 1
        for name in columns
    )
    error_details = F.when(
        F.col("problem").isNotNull(), F.struct("problem", "line_text", *metadata_cols)
    )
    values = (
        F.expr(f"nullif({_UNQUOTE.format(field)}, '')").alias(name)
        for field, name in zip(field_aliases, columns)
    )
    return (
        checked_lines.select(
            "file_day",
            error_details,
            *(F.get("fields", position) for position in positions),
        )
        .toDF("file_day", "damage", *field_aliases)
        .select(
            "file_day",
            "damage",
            F.when(F.isnull("damage"), F.struct(*values)).alias("values"),
        )
    )


def select_valid_rows(parsed_lines: DataFrame) -> DataFrame:
    """Select ``file_day`` and the values of the well-formed lines from :func:`parse_lines`."""
    return parsed_lines.filter("damage IS NULL").select("file_day", "values.*")


def read_fields(checked_lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``file_day`` and ``columns`` of well-formed lines; empty or missing fields are null."""
    valid_lines = checked_lines.filter("problem IS NULL").withColumn(
        "problem", F.lit(None).cast("string")
    )
    return select_valid_rows(parse_lines(valid_lines, columns))
