"""Small test corpora. All texts, credentials and addresses are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from adstrata.session import session_settings
from tests.building import make_arrow_table, make_dataframe

DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
PAGES_SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string()})
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "n_words n_hit n_lines kept row start doc version runs _runs _doc _found _fields score ids "
    "secrets passages component_id host path rule verdict shard offset"
).split()


def generate_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghiklmnoprstué", k=5)) for _ in range(count)]


def text(seed: int, count: int = 60) -> str:
    return " ".join(generate_words(seed, count))


def mutate_text(original: str, num_edits: int, seed: int) -> str:
    words = original.split(" ")
    for position, edit_index in zip(
        random.Random(seed).sample(range(len(words)), num_edits), range(99)
    ):
        words[position] = f"edit{seed}x{edit_index}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_dataframe(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def make_edge_case_documents_df(spark: SparkSession, body: str) -> DataFrame:
    """Build documents with a duplicate row, a null ID, a null text and conflicting columns."""
    df = make_dataframe(
        spark, DOCUMENTS_SCHEMA, [(1, body), (1, body), (None, body), (2, None)]
    )
    return add_conflicting_columns(df)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMNS, "with.dot"]}
    )


def use_small_partitions_and_batches(spark: SparkSession):
    """Configure the session so that small inputs span multiple tasks and Arrow batches."""
    return session_settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
            "spark.sql.shuffle.partitions": "5",
        },
    )


_BOILERPLATE_LINE = "Subscribe to our newsletter today"
_LEAKED_TEXT = text(900, 30)

EDGE_CASE_BENCHMARK_ITEMS = [
    (10, _LEAKED_TEXT),
    (9, " ".join(_LEAKED_TEXT.split()[5:17])),
    (9, "Two, words"),
    (3, None),
    (4, "?!"),
    (5, "ÉTÉ"),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "One\ttwo  WORDS\r\n",
    "ÉTÉ été İ ß   x y 😀 中文 é \x00 \x1f nul\x85next it's <|endoftext|>",
    text(1, 30_000),
    "x" * 5_000,
    "again " * 400,
    *[text(2, 120)] * 3,
    text(2, 120).upper(),
    *(mutate_text(text(2, 120), num_edits, num_edits) for num_edits in (1, 2, 3, 12)),
    *(
        f"{_BOILERPLATE_LINE}\n{text(10 + n)}\n  {_BOILERPLATE_LINE.upper()}\r\n\nshort\n"
        for n in range(4)
    ),
    f"{text(20)}\n{text(21, 9)}\n{text(22)}\n{text(21, 9)}",
    f"é {text(30)} {_LEAKED_TEXT.upper().replace('É', 'é').replace(' ', ', ')} {text(31)}",
    " | ".join(generate_words(40, 50)),
    f"é😀 Password = 'hunter22' token:abc api_key={'ab12' * 8} AKIA{'Q7' * 8} AKIAX {text(50)}",
    f"CC BY cc-by cc by-nc. {text(60)} GNU General\nPublic License; all rights reserved",
]
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "http://",
    "http://net",
    "http://net/",
    "HTTP://WWW.Example.NET/en/Page?x=/de/#y",
    "https://badexample.net/en/",
    "https://example.com/de",
    "https://a.example.com/de/x",
    "https://example.com:80/de/",
    "ftp://É.org/fr/\nx",
    "a?b://c.org?/fr/",
    "http://a.b/http://c.net/",
]


def write_edge_case_corpus(output_dir: Path) -> str:
    tables = {
        "documents": make_arrow_table(
            DOCUMENTS_SCHEMA, ((7 * n - 20, t) for n, t in enumerate(EDGE_CASE_TEXTS))
        ),
        "benchmark": make_arrow_table(BENCHMARK_SCHEMA, EDGE_CASE_BENCHMARK_ITEMS),
        "pages": make_arrow_table(PAGES_SCHEMA, enumerate(EDGE_CASE_URLS)),
        "labels": make_arrow_table(
            LABELS_SCHEMA, [(0, 0, 0), (6, None, None), (7, 1, 1), (99, 1, 0)]
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
