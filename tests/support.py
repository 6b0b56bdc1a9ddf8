"""Test helpers for building small input tables and comparing results."""

import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_FEED_TEXT_COLUMNS = """
    sqldate actor1name actor1countrycode actor1type1code actor2name actor2countrycode
    actor2type1code isrootevent eventcode eventrootcode nummentions numsources avgtone
    actiongeo_fullname dateadded sourceurl
""".split()
_CALENDAR_SIZE_COLUMNS = (
    "slice_days",
    "slices_per_block",
    "block_every_days",
    "block_count",
)
_TEXT = pa.string()
_ID = pa.int64()
_TIME = pa.timestamp("us")

SCHEMAS = {
    "feed_events": {
        "globaleventid": _ID,
        "segment_ts": _TIME,
        **dict.fromkeys(_FEED_TEXT_COLUMNS, _TEXT),
    },
    "archive_files": {"file_name": _TEXT, "header_line": _TEXT},
    "archive_lines": {"line_id": _ID, "file_name": _TEXT, "line_text": _TEXT},
    "ranking_pages": {"page_id": _ID, "url": _TEXT, "fetched_at": _TIME, "html": _TEXT},
    "country_names": {"country_name": _TEXT, "country_code": _TEXT, "name_kind": _TEXT},
    "event_codes": {"event_code": _TEXT, "parent_code": _TEXT, "code_label": _TEXT},
    "studies": {
        "study_id": _ID,
        "anchor_day": pa.date32(),
        **dict.fromkeys(_CALENDAR_SIZE_COLUMNS, pa.int32()),
        **dict.fromkeys(("codes", "countries"), pa.list_(_TEXT)),
    },
}

_event_ids = count(1)


class RecordedWrite(NamedTuple):
    """The output path, physical plan and per-task open file limit of a write."""

    path: str
    plan: str
    open_files: int


def make_event(
    delivered: str, country: str | None = "USA", code: str | None = "010", **overrides
) -> dict:
    """Build a feed row with a unique id. ``dateadded`` defaults to the delivery time."""
    delivered_at = datetime.fromisoformat(delivered)
    return {
        "globaleventid": next(_event_ids),
        "segment_ts": delivered_at,
        "dateadded": f"{delivered_at:%Y%m%d%H%M%S}",
        "actor1countrycode": country,
        "eventcode": code,
        **overrides,
    }


def make_ranking_html(**sections: Sequence[tuple[str, str]]) -> str:
    """Build ranking page HTML from sections, each a list of (name, score) pairs."""
    rows = []
    for title, entries in sections.items():
        rows.append(f'<tr><td colspan="5">{title}</td></tr>')
        rows += [f"<tr><td>1<td>-<td>{name}<td>{score}" for name, score in entries]
    return f"<ul><li>Key</ul><table>{''.join(rows)}</table>"


def make_page(page_id: int, url: str, fetched_at: str, html: str | None) -> tuple:
    return page_id, url, datetime.fromisoformat(fetched_at), html


def make_archive_tables(
    files: dict[str, Sequence[str | None]],
) -> dict[str, list[tuple]]:
    """Build both archive tables from a mapping of file name to [header, *lines]."""
    lines = [(name, line) for name, content in files.items() for line in content[1:]]
    return {
        "archive_files": [(name, content[0]) for name, content in files.items()],
        "archive_lines": [(line_id, *line) for line_id, line in enumerate(lines)][::-1],
    }


def append_rows(
    data_dir: Path | str, table_name: str, rows: Iterable[dict | tuple]
) -> None:
    """Append rows to a table as a new Parquet file. Missing columns are filled with nulls."""
    schema = pa.schema(SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def write_tables(base_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all input tables and return the data directory. Omitted tables are empty."""
    for table_name in SCHEMAS:
        append_rows(base_dir / "data", table_name, tables.get(table_name, []))
    return str(base_dir / "data")


def run_sql(data_dir: Path | str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a data directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(query)
        return result.columns, result.fetchall()


def _sort_key(value: object) -> tuple:
    if isinstance(value, list | tuple):
        return True, tuple(map(_sort_key, value))
    return value is not None, round(value, 6) if isinstance(value, float) else value


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(
            _values_match(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def assert_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-10,
) -> None:
    """Assert rows match in any order, including duplicates, with floats within ``tolerance``."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, data), key=_sort_key) for data in (rows, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, data_dir: Path | str, query: str) -> int:
    """Assert that ``result`` matches the query's columns and rows, and return the row count."""
    columns, rows = run_sql(data_dir, query)
    assert result.columns == columns, f"got {result.columns}, wanted {columns}"
    assert_rows(result, rows)
    return len(rows)


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df``. After ``collect()``, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time in nanoseconds of every file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }
