"""Remove boilerplate lines that recur within a host, such as menus and footers, and drop low-content documents."""

from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from formcast.llm.batches import to_object_array, map_slices
from formcast.llm.documents import evaluate_once, select_texts, deduplicate_by_doc_id
from formcast.llm.joins import join_doc_column, salted_join
from formcast.session import materialize_scratch_table

_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 5
_PUNCTUATION_PATTERN = regex.compile(r"\p{P}+")
_NUMBER_PATTERN = regex.compile(r"\d+")

_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


@dataclass(frozen=True)
class LineRules:
    """Thresholds for boilerplate detection and document quality filtering."""

    max_documents: int = 10
    """Remove lines that appear in more than this many of a host's documents."""
    max_host_share: float = 0.1
    """Remove lines that appear in more than this fraction of a host's documents."""
    always_allowed: int = 3
    """Keep lines that appear in at most this many of a host's documents, regardless of the limits above."""
    min_words: int = 10
    """Minimum word count of a document, both before and after boilerplate removal."""
    max_repeat_percent: int = 20
    """Maximum percentage of a document's words that are part of repeated 5-grams."""
    max_removed_share: float = 0.7
    """Drop a document if more than this fraction of its words is removed."""


def evaluate_quality(
    docs: DataFrame, host: Column | str = "source", rules: LineRules = LineRules()
) -> DataFrame:
    """Compute each document's quality metrics, find its boilerplate lines, and flag whether it is ``kept``.

    Lines are compared after normalizing case, punctuation, whitespace and numbers. A host's documents are counted
    by distinct text, so exact duplicates do not inflate line frequencies; they are left to deduplication.

    Returns ``doc_id``; ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` of
    the original text; ``base_failed`` if that text is too short or repetitive; ``kept``; ``removed_lines`` as
    zero-based line numbers; and ``removed_words``.

    A null or empty text has no words and fails the checks; long texts are not truncated. Null hosts are grouped
    as one separate host. Rows with a null ``doc_id`` are dropped and duplicate ids count once. Other columns are
    ignored, and empty input gives empty output.
    """
    host_key = xxhash64(col(host) if isinstance(host, str) else host).alias("host")
    texts = deduplicate_by_doc_id(select_texts(docs, host_key)).withColumn(
        "text_hash", xxhash64("text")
    )
    base_schema = ", ".join(
        f"{name} long" for name in ["doc_id", "host", "text_hash", *_METRIC_COLUMNS]
    )
    metrics = materialize_scratch_table(
        map_slices(
            texts,
            _measure_slice,
            f"{base_schema}, lines array<struct<number: int, line: long, words: int>>",
        )
    )
    lines = metrics.select("doc_id", "host", "text_hash", inline("lines"))
    frequent_lines = materialize_scratch_table(
        _find_frequent_lines(metrics, lines, rules)
    )
    removals = (
        salted_join(
            lines.drop("text_hash"),
            frequent_lines.drop("count"),
            ["host", "line"],
            "doc_id",
            key_counts=frequent_lines,
        )
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list("number")).alias("numbers"),
            F.sum("words").alias("words"),
        )
    )
    n_words = col("n_words")
    n_removed = coalesce("words", lit(0))
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    too_little_remains = (n_words - n_removed < rules.min_words) | (
        n_removed > rules.max_removed_share * n_words
    )
    return metrics.join(removals, "doc_id", "left").select(
        "doc_id",
        *_METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~too_little_remains).alias("kept"),
        coalesce("numbers", array().cast("array<int>")).alias("removed_lines"),
        n_removed.alias("removed_words"),
    )


def clean_documents(
    docs: DataFrame, host: Column | str = "source", rules: LineRules = LineRules()
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, with boilerplate lines removed and all columns preserved."""
    docs = deduplicate_by_doc_id(docs)
    docs, removed_lines_col = join_doc_column(
        docs, evaluate_quality(docs, host, rules).filter("kept"), "removed_lines"
    )

    def remove_boilerplate(lines: Column) -> Column:
        kept_line_numbers = array_except(
            sequence(lit(0), size(lines) - 1), removed_lines_col
        )
        return array_join(
            transform(kept_line_numbers, lambda line_number: lines[line_number]), "\n"
        )

    text = when(size(removed_lines_col) == 0, col("text")).otherwise(
        evaluate_once(split("text", "\n"), remove_boilerplate)
    )
    return (
        docs.filter(col(removed_lines_col).isNotNull())
        .withColumn("text", text)
        .drop(removed_lines_col)
    )


def _find_frequent_lines(
    metrics: DataFrame, lines: DataFrame, rules: LineRules
) -> DataFrame:
    """Return each ``host, line`` that exceeds a document frequency threshold, with its occurrence ``count``."""
    doc_count = col("documents")
    line_counts = (
        lines.groupBy("host", "line")
        .agg(count_distinct("text_hash").alias("documents"), count("*").alias("count"))
        .filter(doc_count > rules.always_allowed)
    )
    host_counts = metrics.groupBy("host").agg(
        count_distinct("text_hash").alias("host_documents")
    )
    return (
        salted_join(
            materialize_scratch_table(line_counts), host_counts, ["host"], "line"
        )
        .filter(
            (doc_count > rules.max_documents)
            | (doc_count > rules.max_host_share * col("host_documents"))
        )
        .select("host", "line", "count")
    )


def _measure_slice(batch: pa.RecordBatch) -> dict:
    metrics = zip(
        *map(
            _compute_text_metrics,
            to_object_array(batch["text"].cast(pa.large_binary())),
        )
    )
    return {name: batch[name] for name in ("doc_id", "host", "text_hash")} | dict(
        zip([*_METRIC_COLUMNS, "lines"], metrics)
    )


def _compute_text_metrics(text: bytes) -> tuple:
    """Return a text's metrics and its non-blank lines. Takes bytes so that words split on ASCII whitespace only."""
    words, lines, distinct_lines = [], [], set()
    for line_number, line in enumerate(text.split(b"\n")):
        if line_words := line.split():
            words += line_words
            lines.append((line_number, _hash_line(line.decode()), len(line_words)))
            distinct_lines.add(line)
    n_symbols = len(text) - len(text.translate(None, _SYMBOLS))
    word_chars = len(b"".join(words).decode())
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(distinct_lines),
        _count_repeated_words(words),
        lines,
    )


def _hash_line(line: str) -> int:
    """Hash a normalized line.

    Punctuation-only lines keep their punctuation, so that horizontal rules and brackets do not hash to the same value.
    """
    normalized = _PUNCTUATION_PATTERN.sub("", _NUMBER_PATTERN.sub("0", line.casefold()))
    return xxhash.xxh3_64_intdigest(
        " ".join(normalized.split() or line.split()).encode()
    ) - (1 << 63)


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(_WINDOW_WORDS))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return _WINDOW_WORDS + sum(
        min(next_start - start, _WINDOW_WORDS)
        for start, next_start in zip(starts, starts[1:])
    )
