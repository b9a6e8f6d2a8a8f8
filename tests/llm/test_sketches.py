import pytest
import xxhash
from pyspark.sql.functions import avg, col, lit

from formcast.llm import queries, sketches
from formcast.llm.queries_sql import EDITED_TEXTS_SQL
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import (
    LONG_DOC_ID,
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    make_documents_df,
    make_edge_case_df,
    random_text,
    random_words,
)


def compare_sketches(spark, left: str | None, right: str | None, k: int):
    pair_df = spark.createDataFrame([(left, right)], "a string, b string")
    a, b = col("a"), col("b")
    return (
        pair_df.select(
            sketches.sketch(a, k).alias("a"), sketches.sketch(b, k).alias("b")
        )
        .select(
            sketches.estimate_jaccard(a, b, k),
            sketches.estimate_containment(a, b, k),
            sketches.estimate_distinct_count(a, k),
        )
        .first()
    )


def test_estimates_are_exact_for_small_sets(spark):
    words = random_words(34, 1)
    assert compare_sketches(
        spark, " ".join(words[:24]), " ".join(words[10:]).upper(), 128
    ) == (10 / 30, 10 / 20, 20)
    assert compare_sketches(spark, None, " ", 128) == (1, 1, 0)
    assert compare_sketches(spark, "two words", "", 128) == (0, 0, 1)


def test_estimates_are_within_tolerance_for_large_sets(spark):
    words = random_words(12_004, 2)
    jaccard, containment, distinct_count = compare_sketches(
        spark, " ".join(words[:8004]), " ".join(words[2000:]), 1024
    )
    assert jaccard == pytest.approx(0.5, abs=0.05)
    assert containment == pytest.approx(0.75, abs=0.05)
    assert distinct_count == pytest.approx(8000, rel=0.1)


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    words = random_words(1004, 3)
    chunks = [
        (None, " ".join(words[start : start + 104]))
        for start in [0, *range(0, 1000, 100)]
    ]
    docs = make_documents_df(
        spark, [*chunks, (None, None), (1, " ".join(words)), (2, None)]
    )
    sketches_df = docs.select("doc_id", sketches.sketch(col("text")).alias("sketch"))
    merged = index_by_doc_id(sketches.merge_sketches_by_key(sketches_df, ["doc_id"]))
    assert (
        merged[None].sketch == merged[1].sketch
        and len(merged[1].sketch) == 128
        and merged[2].sketch == []
    )
    half_sketches = [
        sketches.sketch(lit(" ".join(half))) for half in (words[:504], words[500:])
    ]
    assert (
        spark.range(1).select(sketches.merge_sketches(*half_sketches)).first()[0]
        == merged[1].sketch
    )


def test_sketches_round_trip_through_hex(spark):
    sketch_col = sketches.sketch(lit(random_text(50, 4)))
    original, decoded = (
        spark.range(1)
        .select(sketch_col, sketches.from_hex(sketches.to_hex(sketch_col)))
        .first()
    )
    assert original == decoded and min(original) < 0 < max(original)


def test_handles_edge_cases_and_empty_input(spark, tmp_path):
    make_edge_case_df(spark).write.parquet(str(tmp_path / "odd/documents.parquet"))
    make_documents_df(spark, list(EDGE_CASE_TEXTS.items())).write.parquet(
        str(tmp_path / "plain/documents.parquet")
    )
    result_df = queries.bottom_k_fingerprints(spark, str(tmp_path / "odd"))
    assert_same_rows(
        result_df.select(result_df.columns[:3]),
        run_sql(EDITED_TEXTS_SQL, str(tmp_path / "plain")),
    )
    actual = index_by_doc_id(result_df)
    assert (
        actual[1].fingerprint == actual[2].fingerprint == ""
        and actual[2].near_next == 1
    )
    assert actual[5].fingerprint == actual[6].fingerprint and actual[6].near_next == 1
    assert actual[LONG_DOC_ID].distinct_shingles == pytest.approx(60_000, rel=0.3)
    for name, rows in (("none", []), ("one", [(1, "all alone")])):
        make_documents_df(spark, rows).write.parquet(
            str(tmp_path / name / "documents.parquet")
        )
        result_rows = queries.bottom_k_fingerprints(
            spark, str(tmp_path / name)
        ).collect()
        assert [row.near_next for row in result_rows] == [1] * len(rows)


def test_query_distinguishes_near_duplicates_without_python_udfs(
    spark, sample_dir, capsys
):
    result_df = queries.bottom_k_fingerprints(spark, sample_dir)
    assert_same_rows(
        result_df.select(result_df.columns[:3]), run_sql(EDITED_TEXTS_SQL, sample_dir)
    )
    edited_similarity, unrelated_similarity = result_df.agg(
        avg("near_edited"), avg("near_next")
    ).first()
    assert 0.45 < edited_similarity < 0.6 and unrelated_similarity < 0.02
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "SinglePartition")
    )


def reference_sketch(text: str, k: int) -> list[int]:
    """Compute a bottom-k sketch, mirroring Spark's ``xxhash64``: start from seed 42 and seed each array element with the running hash."""
    word_hashes = [
        xxhash.xxh64_intdigest(word, 42) for word in text.lower().encode().split()
    ]
    shingle_hashes = set()
    for start in range(max(len(word_hashes) - 4, min(len(word_hashes), 1))):
        running_hash = 42
        for word_hash in word_hashes[start : start + 5]:
            running_hash = xxhash.xxh64_intdigest(
                word_hash.to_bytes(8, "little"), running_hash
            )
        shingle_hashes.add(running_hash - (running_hash >> 63 << 64))
    return sorted(shingle_hashes)[:k]


def test_sketches_match_reference_bottom_k_hashes(spark, small_dir):
    docs = queries.read_corpus_table(spark, small_dir).withColumn(
        "sketch", sketches.sketch(col("text"), 32)
    )
    rows = docs.collect()
    assert [row.sketch for row in rows] == [
        reference_sketch(row.text or "", 32) for row in rows
    ]
    for source, merged in sketches.merge_sketches_by_key(
        docs, ["source"], k=32
    ).collect():
        assert (
            merged
            == sorted(
                {value for row in rows if row.source == source for value in row.sketch}
            )[:32]
        )
