"""Small synthetic corpora for the tests."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Extra input columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "digest",
    "row",
    "size",
    "kept",
    "n_tokens",
    "start",
    "label",
    "document",
    "identity",
)

_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
        **dict.fromkeys(CONFLICTING_COLUMNS, pa.string()),
    }
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences and lines of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = "an er th in on re ed ch ie ung tion é ü ñ".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 1, 1, 1], k=n_words)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).rstrip()


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced by new ones."""
    words = split_words(text)
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls, blank and long texts, duplicates and special characters."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "one"),
        (None, generate_text(9005, 60)),
        (None, generate_text(9006, 45), None, None),
        (9007, generate_text(9007, 50)),
        (9007, generate_text(9007, 50)),
        (9007, generate_text(9008, 50)),
        (-9009, "ΟΔΟΣ. İz é ́a no break wide 😀,x nul\x00 nul a.b,c... it's 12.5"),
        (
            9010,
            "x <|endoftext|> y <|ENDOFTEXT|>\r\n\r\nx <|endoftext|> y \x1c\x85 क़. 漢字,end.",
        ),
        (2**62, generate_text(9011, 60_000)),
    ]


def write_table(data_dir: Path, name: str, table: pa.Table, files: int = 3) -> str:
    """Write a table as ``files`` Parquet files and return the data directory."""
    (data_dir / f"{name}.parquet").mkdir(parents=True)
    for part in range(files):
        indices = pa.array(range(part, len(table), files), pa.int64())
        pq.write_table(
            table.take(indices), data_dir / f"{name}.parquet" / f"{part}.parquet"
        )
    return str(data_dir)


def write_documents(data_dir: Path, rows: Iterable[tuple], files: int = 3) -> str:
    """Write (doc_id, text) or (doc_id, text, lang, source) rows and return the data directory."""
    records = []
    for doc_id, text, *metadata in rows:
        values = (
            doc_id,
            text,
            *(metadata or ("en", "web")),
            None if text is None else len(text),
        )
        records.append(
            dict(zip(_DOCUMENT_SCHEMA.names, (*values, *CONFLICTING_COLUMNS)))
        )
    return write_table(
        data_dir, "documents", pa.Table.from_pylist(records, _DOCUMENT_SCHEMA), files
    )


def documents(spark: SparkSession, data_dir: Path, rows: Iterable[tuple]) -> DataFrame:
    return spark.read.parquet(f"{write_documents(data_dir, rows)}/documents.parquet")


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))
