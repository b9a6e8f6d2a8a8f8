"""Bottom-k sketches of a text's shingles (Broder, 1997), written with built-in functions only.

A sketch is an ascending ``array<long>`` of the ``k`` smallest distinct shingle hashes. One that is shorter
than ``k`` is the whole set, and estimates from such sketches are exact. Use the same ``k`` throughout.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    col,
    collect_list,
    conv,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from formcast.llm.documents import evaluate_once, extract_words

DEFAULT_K = 128

_MAX_HASH = (1 << 63) - 1


def sketch(text: Column, k: int = DEFAULT_K, shingle_words: int = 5) -> Column:
    """The sketch of a whole text's lower-cased word shingles, however long it is.

    A text with fewer words than a shingle has its whole sequence as one. A null text, or one without
    words, has the empty sketch. Equal texts have equal sketches, and no other row or column matters.
    """

    def shingle_hashes(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - shingle_words + 1, lit(1)))
        hashes = transform(
            starts, lambda start: xxhash64(F.slice(words, start, shingle_words))
        )
        return when(size(words) > 0, hashes).otherwise(array().cast("array<long>"))

    word_hashes = transform(extract_words(lower(text)), lambda word: xxhash64(word))
    return _bottom_k(array_distinct(evaluate_once(word_hashes, shingle_hashes)), k)


def merge_sketches(left: Column, right: Column, k: int = DEFAULT_K) -> Column:
    """The sketch of the union of two sets of shingles."""
    return _bottom_k(array_union(left, right), k)


def merge_sketches_by_key(
    parts: DataFrame, keys: Sequence[str], column: str = "sketch", k: int = DEFAULT_K
) -> DataFrame:
    """One merged sketch per value of ``keys``, such as a book's from its chapters or a source's from its documents.

    Each task keeps only its ``k`` smallest hashes per group, so a group may have any number of parts.
    Null is a key like any other, a null sketch is empty, and repeated parts change nothing.
    """
    hashes = parts.select(*keys, explode_outer(column).alias(column)).distinct()
    place = row_number().over(Window.partitionBy(*keys).orderBy(asc_nulls_last(column)))
    smallest = hashes.withColumn("_place", place).filter(col("_place") <= k)
    return smallest.groupBy(*keys).agg(sort_array(collect_list(column)).alias(column))


def estimate_distinct_count(hashes: Column, k: int = DEFAULT_K) -> Column:
    """The estimated number of distinct shingles, from how small the k-th smallest hash is."""
    share_below = get(hashes, k - 1).cast("double") / 2.0**64 + 0.5
    return when(size(hashes) < k, size(hashes)).otherwise(
        try_divide(lit(k - 1), share_below)
    )


def estimate_jaccard(left: Column, right: Column, k: int = DEFAULT_K) -> Column:
    """The estimated Jaccard similarity of two sets of shingles; 1 if both are empty."""
    either = _count_comparable(array_union(left, right), left, right, k)
    return when(either == 0, 1.0).otherwise(size(array_intersect(left, right)) / either)


def estimate_containment(part: Column, whole: Column, k: int = DEFAULT_K) -> Column:
    """The estimated share of the shingles of ``part`` that are in ``whole``.

    It is 1 if ``part`` is empty, and null if it is so much smaller that the sketches have nothing to compare.
    """
    shared = try_divide(
        size(array_intersect(part, whole)), _count_comparable(part, part, whole, k)
    )
    return when(size(part) == 0, 1.0).otherwise(shared)


def to_hex(hashes: Column) -> Column:
    """A sketch as text, with 16 hexadecimal digits per hash."""
    return array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")


def from_hex(text: Column) -> Column:
    """The sketch that ``to_hex`` wrote."""
    values = regexp_extract_all(text, lit(".{16}"), 0)
    return transform(values, lambda digits: conv(digits, 16, -10).cast("long"))


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(sort_array(hashes), 1, k)


def _count_comparable(hashes: Column, left: Column, right: Column, k: int) -> Column:
    """How many of ``hashes`` lie in the range where both sketches hold all hashes of their sets."""
    limit = least(get(left, k - 1), get(right, k - 1), lit(_MAX_HASH))
    return evaluate_once(
        limit, lambda highest: size(F.filter(hashes, lambda value: value <= highest))
    )
