"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "score size count key rate copies host lines kept removed_lines position ids row component_id "
    "toxic target base sketch _range _shard _repeated_id token_ids links pair"
).split()

LONG_DOC_ID = 7


def random_words(
    count: int, seed: int, letters: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(4, 9))) for _ in range(count)]


def random_text(count: int, seed: int, **kwargs) -> str:
    return " ".join(random_words(count, seed, **kwargs))


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples of ``doc_id, text`` and, optionally, ``lang`` and ``source``."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
        )
    )


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\r\n\x0b\x0c ", "en", "a"),
    (4, "Ünï¢ödé 漢字 😀 x \0 <|endoftext|> it's 1,234.5", "de", "ü"),
    (5, random_text(40, 5), "en", "a"),
    (5, random_text(40, 5), "en", "a"),
    (6, random_text(40, 5), "en", None),
    (LONG_DOC_ID, random_text(60_000, 7), "en", "b"),
    (8, "x" * 30_000, None, "b"),
    (9, "a " + random_text(30, 9), "en", "b"),
    (9, "b " + random_text(30, 10), "en", "b"),
    (None, random_text(30, 11), "en", "a"),
    (-(2**63), "one", "en", "a"),
    (2**63 - 1, "two words", "en", "a"),
]

# Expected text per id for the rows above, as seen by operators that key documents by id.
EDGE_CASE_TEXTS = {
    doc_id: text or "" for doc_id, text, *_ in EDGE_CASE_ROWS if doc_id is not None
}


def make_edge_case_df(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, empty and very long texts, ties, duplicate rows and ids, and conflicting column names."""
    return make_documents_df(spark, EDGE_CASE_ROWS).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("untouched"))
    )


def index_by_doc_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the ids are unique."""
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
