import math
from collections import Counter
from itertools import groupby, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from formcast.llm import mixing, queries
from formcast.llm.mixing import mix_sources, resample_documents, cyclic_weights
from formcast.llm.queries_sql import MIX_TARGETS_SQL
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    make_documents_df,
    make_edge_case_df,
)


@pytest.fixture(scope="module")
def uneven(spark):
    """Skewed corpus: ``b`` has most documents but a low weight; ``a`` and the null source are too small for their weights."""
    sources = ["b"] * 14 + ["c"] * 4 + ["a", None]
    return make_documents_df(
        spark,
        [(n, "w " * (1 + n * 7 % 53), None, sources[n % 20]) for n in range(2000)],
    )


def test_sampling_rates_are_exponential_in_size_and_meet_targets(uneven, monkeypatch):
    mix = index_by_doc_id(mix_sources(uneven, cyclic_weights([3, 1, 2]), volume=0.7))
    for source in ("a", "b", "c", None):
        source_rows = [row for row in mix.values() if row.source == source]
        target = source_rows[0].target
        assert (target == 2 * source_rows[0].source_size) == (source in ("a", None))
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=1e-5
        )
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= 3
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
            for row in source_rows
        )
        tilt_params = [
            math.log(row.rate) / row.size for row in source_rows if row.rate < 2
        ]
        assert tilt_params == pytest.approx(tilt_params[:1] * len(tilt_params))
    targets = {row.source: row.target for row in mix.values()}
    assert targets["c"] == pytest.approx(2 * targets["b"])
    assert sum(targets.values()) == pytest.approx(
        0.7 * sum(row.size for row in mix.values())
    )
    monkeypatch.setattr(mixing, "_SOURCES_PER_TASK", 2)
    assert (
        index_by_doc_id(
            mix_sources(uneven.repartition(5), cyclic_weights([3, 1, 2]), volume=0.7)
        )
        == mix
    )


def test_base_rates_bias_sampling_and_unweighted_sources_are_excluded(uneven):
    def weight_only_source_b(sources_df):
        return sources_df.withColumn("weight", when(col("source") == "b", 1))

    boost_condition = col("doc_id") % 2 == 0
    mix_df = mix_sources(
        uneven,
        weight_only_source_b,
        volume=0.3,
        base_rate=when(boost_condition, 0.8).otherwise(0.1),
    )
    group_totals = (
        mix_df.filter("copies > 0")
        .groupBy("source", boost_condition)
        .agg(F.sum("copies"))
        .collect()
    )
    copies = {(source, is_boosted): count for source, is_boosted, count in group_totals}
    assert (
        copies.keys() == {("b", True), ("b", False)}
        and 5 < copies["b", True] / copies["b", False] < 12
    )


def test_short_documents_fill_budget_left_by_oversized_document(spark):
    docs = make_documents_df(
        spark, [(0, "w " * 10_000), *((n, "w w") for n in range(1, 5001))]
    )
    mix = index_by_doc_id(mix_sources(docs, cyclic_weights([1]), volume=1.2))
    assert sum(row.copies * row.size for row in mix.values()) == 24_000
    assert mix[0].copies == 1 and {row.copies for row in mix.values()} == {1, 2}


def test_top_up_scans_entire_queue_and_ends_with_closest_fit(spark):
    queues = {
        "refilled": [500, 60, 50, 30, 20, 7, 6, 2, 2, 1, 1],
        "nearer": [190] * 400 + [110, 110],
        "full": [200],
    }
    rows = [
        (
            source,
            float(position),
            1000 * source_index + position,
            size,
            100 - sum(sizes[:position]),
        )
        for source_index, (source, sizes) in enumerate(queues.items())
        for position, size in enumerate(sizes)
    ]
    candidates_df = spark.createDataFrame(
        rows, "source_key string, turn double, doc_id long, size long, room long"
    )
    assert index_by_doc_id(
        mixing._select_top_up_ids(candidates_df, mixing._SourceFrameHelper(len(queues)))
    ).keys() == {1, 3, 5, 7, 9, 1400}


def test_resampling_edge_cases_preserves_columns(spark):
    docs = make_edge_case_df(spark)
    mix_df = queries.standard_mix(docs)
    mix = index_by_doc_id(mix_df)
    assert {doc_id: row.size for doc_id, row in mix.items()} == {
        k: len(v.encode().split()) for k, v in EDGE_CASE_TEXTS.items()
    }
    assert [mix[doc_id].copies for doc_id in (1, 2, 3, 4, 5)] == [0, 0, 0, 2, 2]
    resampled_df = resample_documents(docs, mix_df)
    assert resampled_df.columns == docs.columns
    rows = resampled_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        {doc_id: row.copies for doc_id, row in mix.items()}
    )
    assert {row.copies for row in rows} == {"untouched"}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_samples_nothing_from_corpus_without_words(spark, rows):
    mix_df = queries.standard_mix(make_documents_df(spark, rows))
    assert [(row.target, row.copies) for row in mix_df.collect()] == [(0, 0)] * len(
        rows
    )


def test_query_matches_sql_and_meets_targets_within_tolerance(spark, sample_dir):
    mix_df = queries.entropy_balanced_mix(spark, sample_dir)
    assert_same_rows(
        mix_df.select(mix_df.columns[:4]), run_sql(MIX_TARGETS_SQL, sample_dir)
    )
    assert mix_df.filter("taken > 2 * size").count() == 0
    for _, target, sampled_size in (
        mix_df.groupBy("source_size", "target").agg(F.sum("taken")).collect()
    ):
        assert sampled_size == pytest.approx(target, rel=0.02)


def test_rounding_error_of_small_sources_is_comparable_to_exhaustive_search(
    spark, small_dir
):
    mix_rows = (
        queries.standard_mix(queries.read_corpus_table(spark, small_dir))
        .orderBy("source")
        .collect()
    )
    n_compared = 0
    for (_, target), rows in groupby(mix_rows, lambda row: (row.source, row.target)):
        rows = list(rows)
        abs_error = abs(sum(row.copies * row.size for row in rows) - target)
        assert abs_error <= 0.02 * target
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
            for row in rows
        )
        if len(rows) <= 10 and any(row.rate % 1 for row in rows):
            roundings = product(
                *(
                    {math.floor(row.rate) * row.size, math.ceil(row.rate) * row.size}
                    for row in rows
                )
            )
            assert (
                abs_error
                <= max(
                    min(abs(sum(word_counts) - target) for word_counts in roundings),
                    0.005 * target,
                )
                + 1e-6
            )
            n_compared += 1
    assert n_compared


@pytest.mark.parametrize(("long_texts", "target"), [(1, 30_333), (20, 291_000)])
def test_short_documents_offset_rounding_error_of_long_documents_when_downsampling(
    spark, long_texts, target
):
    sizes = [20_000] * long_texts + [100] * 200
    docs = make_documents_df(
        spark, [(doc_id, "w " * size) for doc_id, size in enumerate(sizes)]
    )
    mix_rows = index_by_doc_id(
        mix_sources(docs, cyclic_weights([1]), volume=target / sum(sizes))
    ).values()
    assert (
        len(mix_rows) == len(sizes)
        and abs(sum(row.copies * row.size for row in mix_rows) - target) <= 50
    )
