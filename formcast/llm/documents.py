"""Shared helpers for corpus operators: text normalization, tokenization and document ids."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    max_by,
    regexp_extract_all,
    struct,
    to_json,
    transform,
)

from formcast.llm.joins import broadcast_if_small, unique_column_name
from formcast.session import checkpointed

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def extract_words(text: Column) -> Column:
    """Split a text into an array of words. A null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it per array element."""
    return transform(array(value), func)[0]


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` as valid UTF-8 (null becomes empty), and any ``extra_cols``."""
    text = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_cols
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators whose results reference documents by id.

    Rows with a null id are dropped. Among rows with the same id, the one whose text sorts last is kept,
    with the other columns as tie-breakers. Only ids are shuffled unless there are duplicates.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    duplicate_ids = (
        docs.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = broadcast_if_small(checkpointed(duplicate_ids))
    row = struct("*")
    deduplicated = (
        docs.join(duplicate_ids, "doc_id", "left_semi")
        .select(
            "doc_id", row.alias("row"), struct("text", to_json(row)).alias("preference")
        )
        .groupBy("doc_id")
        .agg(max_by("row", "preference").alias("row"))
    )
    duplicate_id_col = unique_column_name(docs, "_repeated_id")
    unique_docs = docs.join(
        duplicate_ids.toDF(duplicate_id_col),
        col("doc_id") == col(duplicate_id_col),
        "left_anti",
    )
    return unique_docs.unionByName(deduplicated.select("row.*"))


def in_fold(folds: int, fold: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to ``fold`` out of ``folds``. The assignment is deterministic."""
    return crc32(col("doc_id").cast("string")) % folds == fold
