import random
from collections import Counter

from formcast.llm import queries
from formcast.llm.line_frequency import clean_documents, evaluate_quality
from formcast.llm.queries_sql import QUALITY_MEASURES_SQL
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import (
    LONG_DOC_ID,
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    make_documents_df,
    make_edge_case_df,
    random_text,
)


def test_removes_frequent_lines_per_host_and_drops_mostly_boilerplate_documents(spark):
    footers = ["Page {} of 90 - Contact us!", "page {}  of 7 contact US"]
    notice = random_text(60, 999)
    rows = [
        (
            n,
            f"{random_text(30, n)}\n\n{footers[n % 2].format(n)}\n{notice}",
            None,
            "busy",
        )
        for n in range(300)
    ]
    rows += [(300, f"{notice}\n{random_text(12, 300)}", None, "busy")]
    rows += [(301, f"{footers[0].format(1)}\n{random_text(9, 1)}", None, "busy")]
    rows += [
        (
            302,
            f"{random_text(30, 302)}\n{footers[0].format(1)}\n{notice}",
            None,
            "quiet",
        )
    ]
    docs = make_documents_df(spark, rows)
    quality = index_by_doc_id(evaluate_quality(docs))
    cleaned = index_by_doc_id(clean_documents(docs))
    assert all(
        quality[n].removed_lines == [2, 3]
        and cleaned[n].text == random_text(30, n) + "\n"
        for n in range(300)
    )
    assert [
        (quality[n].base_failed, quality[n].kept, n in cleaned) for n in (300, 301)
    ] == [(False,) * 3] * 2
    assert cleaned[302].text == rows[302][1]


def test_frequency_thresholds_count_distinct_documents(spark):
    def make_host_rows(host, first_id, n_docs, n_with_menu):
        ids = range(first_id, first_id + n_docs)
        return [
            (n, random_text(30, n) + "\nmenu" * (n in ids[:n_with_menu]), None, host)
            for n in ids
        ]

    rows = make_host_rows("at the limit", 0, 120, 10) + make_host_rows(
        "over it", 200, 120, 11
    )
    rows += make_host_rows(None, 400, 20, 4) + make_host_rows("tiny", 500, 3, 3)
    rows += [(600 + n, random_text(30, 600), None, "copies") for n in range(50)]
    quality = index_by_doc_id(evaluate_quality(make_documents_df(spark, rows)))
    assert {doc_id for doc_id, row in quality.items() if row.removed_lines} == {
        *range(200, 211),
        *range(400, 404),
    }
    assert all(row.kept for row in quality.values())


def test_edge_case_metrics_match_sql(spark, tmp_path):
    extra_rows = [
        (20, "a b c d e x a b c d e\n#<>\r\n#<>\r\n#<>\n \n \n"),
        (21, "la " * 6),
        (22, "la " * 5 + random_text(30, 1)),
    ]
    make_documents_df(spark, [*EDGE_CASE_TEXTS.items(), *extra_rows]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    quality_df = evaluate_quality(
        make_edge_case_df(spark).unionByName(
            make_documents_df(spark, extra_rows), allowMissingColumns=True
        )
    )
    assert_same_rows(
        quality_df.select(quality_df.columns[:7]),
        run_sql(QUALITY_MEASURES_SQL, str(tmp_path)),
    )


def test_cleaning_preserves_columns_and_handles_empty_input(spark):
    docs = make_edge_case_df(spark)
    cleaned_df = clean_documents(docs)
    assert cleaned_df.columns == docs.columns
    actual = {
        doc_id: (row.text, row.removed_lines)
        for doc_id, row in index_by_doc_id(cleaned_df).items()
    }
    assert actual == {
        doc_id: (EDGE_CASE_TEXTS[doc_id], "untouched")
        for doc_id in (5, 6, LONG_DOC_ID, 9)
    }
    assert clean_documents(make_documents_df(spark, [])).count() == 0


def test_query_matches_sql_and_keeps_high_quality_documents(spark, sample_dir):
    quality_df = queries.line_frequency_quality(spark, sample_dir)
    assert_same_rows(
        quality_df.select(quality_df.columns[:7]),
        run_sql(QUALITY_MEASURES_SQL, sample_dir),
    )
    labels_df = queries.read_corpus_table(spark, sample_dir, "labels")
    high_quality_rows = (
        quality_df.join(labels_df, "doc_id").filter("quality = 1").collect()
    )
    assert not any(row.kept for row in high_quality_rows if row.base_failed)
    assert sum(row.kept for row in high_quality_rows) > 0.98 * sum(
        not row.base_failed for row in high_quality_rows
    )


def test_removed_lines_and_kept_flags_match_brute_force(spark):
    rng = random.Random(0)
    line_pool = [random_text(3 + n % 9, 5000 + n) for n in range(60)]
    rows, normalized_lines = [], {}
    for doc_id in range(400):
        lines = rng.choices(
            line_pool, [1 / (n + 1) for n in range(60)], k=rng.randint(1, 5)
        )
        lines.insert(
            rng.randint(0, len(lines)), random_text(rng.choice([0, 4, 12, 40]), doc_id)
        )
        text = "\n".join(
            rng.choice([line, line.upper(), line and f" {line}!"]) for line in lines
        )
        rows.append(
            (
                doc_id,
                text,
                None,
                rng.choices(["big", "mid", "small", None], [30, 6, 1, 3])[0],
            )
        )
        normalized_lines[text] = lines
    rows += [(400 + n, *rows[0][1:]) for n in range(20)]
    distinct_docs = {(host, text) for _, text, _, host in rows}
    docs_per_host = Counter(host for host, _ in distinct_docs)
    docs_per_line = Counter(
        (host, line)
        for host, text in distinct_docs
        for line in set(normalized_lines[text])
        if line
    )
    actual = index_by_doc_id(evaluate_quality(make_documents_df(spark, rows)))
    for doc_id, text, _, host in rows:
        threshold, total_words = max(3, min(10, 0.1 * docs_per_host[host])), len(
            text.split()
        )
        removed_words = {
            n: len(line.split())
            for n, line in enumerate(normalized_lines[text])
            if docs_per_line[host, line] > threshold
        }
        lacks_content = (
            total_words - sum(removed_words.values()) < 10
            or sum(removed_words.values()) > 0.7 * total_words
        )
        assert actual[doc_id].removed_lines == list(removed_words)
        assert actual[doc_id].kept == (
            not actual[doc_id].base_failed and not lacks_content
        )
    assert 50 < sum(row.kept for row in actual.values()) < 350
