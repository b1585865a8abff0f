"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df, get_sample_data_dir

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    key score row label fingerprint content spans votes signals found size id start piece length
    ids tail word threshold rejected keeper place seed words copies _salt
""".split()

_SYLLABLES = "ba ce di fo gu ha ji ko lu me ni po ra su te vi wo za ün ér".split()
_FUNCTION_WORDS = "the of and a to in".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text deterministically from ``seed``."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        )
        for _ in range(num_words)
    )


def make_edge_case_rows(
    long_words: int = 200_000,
) -> list[tuple[int | None, str | None]]:
    """Return edge-case ``(doc_id, text)`` rows.

    Covers null, empty, blank, Unicode and very long texts; null, boundary and duplicate ids; and
    an exact duplicate row.
    """
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "One"),
        (
            9005,
            "\ufeffÉté\u00a0İß 😀\x00 日本語\u2003x \u0085 <|endoftext|> it's  'S\n\n 12 ",
        ),
        (9006, generate_text(9006, long_words)),
        (None, generate_text(9007, 120)),
        (None, None),
        (9008, generate_text(9008, 120)),
        (9008, generate_text(9008, 120)),
        (9009, generate_text(9009, 120)),
        (9009, generate_text(9010, 120)),
        (-(2**63), generate_text(9011, 90)),
        (2**63 - 1, generate_text(9012, 90)),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ids and texts, with some null languages and conflicting column names."""
    docs = make_df(spark, "doc_id bigint, text string", rows).selectExpr(
        "*",
        "if(doc_id % 7 = 0, NULL, 'en') AS lang",
        "string(NULL) AS source",
        "bigint(length(text)) AS n_chars",
    )
    return docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def read_sample_rows(table: str, *columns: str, size: str = "sf0.001") -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    arrow_table = pq.read_table(
        f"{get_sample_data_dir(size)}/{table}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))
