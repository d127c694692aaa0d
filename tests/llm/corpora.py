"""Small test corpora. All texts, addresses and numbers in them are synthetic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import make_df

SCHEMAS = {
    "documents": "doc_id long, text string, source string, lang string",
    "labels": "doc_id long, toxic int, quality int",
    "embeddings": "vec_id long, embedding array<float>",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
# Column names the operators use internally, added to the inputs to expose name collisions.
CLASHING_NAMES = (
    "count row value name kept keep_id identity node start end offset piece length site words "
    "score grade token window n_words listed_id host path rule verdict template contaminated "
    "vector cluster distance nearest part word labels size slot shard position"
).split()


def generate_random_text(rng: Random, n_words: int, vocab_size: int = 5000) -> str:
    digits_to_letters = str.maketrans("0123456789", "aeioubdklm")
    return " ".join(str(rng.randrange(vocab_size)) for _ in range(n_words)).translate(
        digits_to_letters
    )


def replace_random_words(rng: Random, text: str, n_changes: int) -> str:
    words = text.split()
    for _ in range(n_changes):
        words[rng.randrange(len(words))] = generate_random_text(
            rng, rng.randrange(3), 10**6
        )
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    return make_df(spark, "doc_id long, text string", list(texts.items()))


def write_corpus(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write every corpus table to `folder` with extra columns. Omitted tables are written empty."""
    for table_name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in tables.get(table_name, [])
        ]
        table = pa.Table.from_pylist(rows, schema)
        for extra_column in CLASHING_NAMES:
            table = table.append_column(
                extra_column, pa.array(["surplus"] * len(rows), pa.string())
            )
        pq.write_table(table, folder / f"{table_name}.parquet")
    return str(folder)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls, empty texts, a text over 1 MB, ties, and duplicate texts and rows."""
    rng = Random(7)
    passage = generate_random_text(rng, 70)
    benchmark_item = generate_random_text(rng, 20)
    base_text = generate_random_text(rng, 200)
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "ONE",
        "o n e",
        "on  e",
        "two words",
        "É 😀 中文\xa0e\u0301 İ \x00 ΑΣ <|endoftext|> it's\x1c.",
        "😀 write to ann@example.org, 10.0.0.256 or 10.0.0.25, +1 (202) 555-0100.",
        "4111 1111 1111 1111 and 4111-1111-1111-1112",
        base_text,
        base_text.upper(),
        base_text.replace(" ", "\n", 3),
        replace_random_words(rng, base_text, 2),
        replace_random_words(rng, base_text, 40),
        f"{generate_random_text(rng, 230_000)} {passage} {benchmark_item}",
        "x" * 20_000,
        "1 " * 9_000,
        "1 " * 60,
        f"  {passage}\t{generate_random_text(rng, 9)} ",
        f"{generate_random_text(rng, 5)}, {benchmark_item.title()}!",
        *(
            f"{generate_random_text(rng, 8)}\n  All rights reserved \n\n{generate_random_text(rng, 3)}"
            for _ in range(6)
        ),
        *(
            f"{generate_random_text(rng, 8)} grawlix {generate_random_text(rng, 3)}"
            for _ in range(6)
        ),
    ]
    documents = [
        (i - 3, text, f"site{i % 7}" if i % 7 else None, ["en", None, "", "de"][i % 4])
        for i, text in enumerate(texts)
    ]
    labels = [
        (doc_id, int("grawlix" in (text or "")), doc_id % 2)
        for doc_id, text, *_ in documents
    ]
    pages = [
        (1, "HTTP://WWW.Example.NET/en/1?x=/de/", "<p>fine</p>"),
        (2, None, None),
        (3, "no scheme", "casino"),
        (4, "http://a.example.com/" + "deep/" * 5000, ""),
    ]
    return {
        "documents": [
            *documents,
            documents[11],
            (None, base_text, None, "fr"),
            (4, "less", "x", "es"),
        ],
        "labels": [*labels, labels[-1], (None, 1, 1), (5, None, None), (999, 1, 1)],
        "benchmark": [
            (10, benchmark_item),
            (9, benchmark_item),
            (9, benchmark_item),
            (2, None),
            (3, "?"),
            (None, "two words"),
        ],
        "pages": [*pages, pages[0], (None, "http://example.org/", "")],
    }


def texts_by_id(rows: Sequence[tuple]) -> dict[int, str]:
    """Map each non-null ID to its last text in sort order (null as ""), as the operators do."""
    return dict(sorted((row[0], row[1] or "") for row in rows if row[0] is not None))
