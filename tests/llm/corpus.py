"""Helpers for building small test corpora. All texts are synthetic, even if they look real."""

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.types import StructType

from airtally.plans.staging import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row rank total count score density word words ids position fingerprint component_id "
    "text_hash item band draw keep host path rule verdict n_tokens docs rejected copy _salt _cell"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "it's they'RE we've  'll '' 'd\n\n \n  end  ",
    "no\u00a0break\u2003em\x1cseparator\x85next\u180e line\u2028\ufeff",
    "ÉCOLE Straße İstanbul ΟΔΟΣ e\u0301 ﬁ",
    "日本語のテキスト、한국어 नमस्ते مرحبا 🙂👩‍💻",
    "new letters a\U0001e290b \U00031350c and digits 1\U0001e4f12",
    "12 345.6 ½ ٧ \x00 \ufffd",
    "before <|endoftext|> after<|endoftext|>x <s> </s>",
    "x" * 30_000,
    " " * 5_000 + "!" * 5_000,
]


def generate_text(seed: int, num_words: int, alphabet: str = "aeioubdgkmnprst") -> str:
    """Generate a text of random words, a few of them frequent and most of them rare."""
    rng = Random(seed)
    lengths = rng.choices([1, 2, 4, 5, 7], k=num_words)
    return " ".join("".join(rng.choices(alphabet, k=length)) for length in lengths)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case texts, a very long text, a duplicate row, a duplicate id and null ids."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (100, generate_text(100, 130_000)),
        *[(101, generate_text(101, 40))] * 2,
        (102, generate_text(102, 40)),
        (102, generate_text(103, 40)),
        (None, generate_text(104, 40)),
        (None, generate_text(105, 40)),
    ]


def create_df(
    spark: SparkSession, data: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    return create_local_df(spark, data, StructType.fromDDL(schema_ddl))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each conflicting name not yet present, plus a map with a dotted name."""
    extra_columns = {
        name: lit(name) for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    }
    return df.withColumns({**extra_columns, "odd.name": create_map(lit("a"), lit(1))})


def documents(spark: SparkSession, data: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows and add the conflicting columns."""
    return with_conflicting_columns(
        create_df(spark, data, "doc_id bigint, text string")
    )


def read_sample_rows(data_dir: Path, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    arrow_table = pq.read_table(
        data_dir / f"{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values(), strict=True))


def run_sql(data_dir: Path, table_name: str, query: str) -> pa.Table:
    """Run a DuckDB query against one Parquet table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return connection.sql(query).to_arrow_table()
