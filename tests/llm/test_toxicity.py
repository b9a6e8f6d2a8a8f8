import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from formcast.llm import queries, toxicity
from formcast.llm.documents import in_fold
from formcast.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    make_documents_df,
    make_edge_case_df,
    random_text,
    random_words,
)

# Synthetic toxic and non-toxic vocabularies.
TOXIC_WORDS = ["grobnik", "snarfle", "blüggut"]
NON_TOXIC_WORDS = random_words(300, 0)
LABEL_SCHEMA = "doc_id long, toxic int"


def random_sentences(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        " ".join(rng.choices(NON_TOXIC_WORDS, k=8)).capitalize() + "."
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a corpus where every fifth document has one toxic sentence in ten and a few labels are wrong or null."""
    docs, labels = [], [(None, 1), (1, None)]
    for doc_id in range(400):
        sentences = random_sentences(10, doc_id)
        is_toxic = doc_id % 5 == 0
        if is_toxic:
            sentences[doc_id % 9] = f"{TOXIC_WORDS[doc_id % 3]} {sentences[doc_id % 9]}"
        docs.append((doc_id, " ".join(sentences)))
        labels.append((doc_id, int(is_toxic or doc_id % 97 == 3)))
    return fit_toxicity_model(
        make_documents_df(spark, docs),
        spark.createDataFrame(labels, LABEL_SCHEMA),
        max_documents=350,
    )


def test_locates_toxic_sentences_from_document_level_labels(spark, model):
    toxic_sentences = ["You BLÜGGUT!", "a snarfle, no less"]
    text = f"Ça va, 漢字 😀? {toxic_sentences[0]} {' '.join(random_sentences(2000, 1))}\n{toxic_sentences[1]}\nthe end"
    results = index_by_doc_id(
        score_toxicity(
            make_documents_df(
                spark, [(1, text), (2, " ".join(random_sentences(2000, 2)))]
            ),
            model,
        )
    )
    assert (
        results[1].score > 0.9
        and [text[span.start : span.end] for span in results[1].offending]
        == toxic_sentences
    )
    assert (
        results[2].score < 0.2
        and results[2].offending == []
        and results[2].n_sentences == 2000
    )


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    scaled_model = model._replace(weights=model.weights / 2)
    result = score_toxicity(
        make_documents_df(spark, [(1, "One grobnik. Two. Three snarfle")]),
        scaled_model,
        threshold=0,
    ).first()
    assert len(result.offending) == 3
    assert 1 - result.score == pytest.approx(
        math.exp(-model.leak) * math.prod(1 - s.score for s in result.offending)
    )


def test_scores_and_filters_edge_case_rows(spark, model):
    docs_df = make_edge_case_df(spark)
    results = score_toxicity(docs_df, model).collect()
    assert Counter(row.doc_id for row in results) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert all(0 <= row.score < 0.5 for row in results)
    filtered_df = drop_toxic(
        docs_df.unionByName(
            make_documents_df(spark, [(20, "Grobnik.")]), allowMissingColumns=True
        ),
        model,
    )
    assert filtered_df.columns == docs_df.columns
    assert {
        doc_id: row.score for doc_id, row in index_by_doc_id(filtered_df).items()
    } == dict.fromkeys(EDGE_CASE_TEXTS, "untouched")
    assert drop_toxic(make_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(doc_id, 0) for doc_id in EDGE_CASE_TEXTS],
        [(1, 1), (5, 0), (7, 0), (9, 0), (9, None)],
    ],
)
def test_uninformative_labels_flag_no_documents(spark, labels):
    docs_df = make_edge_case_df(spark)
    model = fit_toxicity_model(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert all(0 <= row.score < 0.5 for row in score_toxicity(docs_df, model).collect())


def test_precision_and_recall_on_held_out_documents(spark, large_dir):
    labels_df = queries.read_corpus_table(spark, large_dir, "labels")
    results = (
        queries.toxicity_scores(spark, large_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    confusion_matrix = Counter((row.toxic, row.predicted) for row in results)
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
    assert confusion_matrix[1, 1] > 0.8 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )


def test_distributed_fit_matches_grid_search_optimum(spark, monkeypatch):
    # Synthetic text -> (total occurrences, occurrences labelled toxic).
    counts_by_text = {
        "zug.": (40, 24),
        "zug. zug.": (20, 17),
        "vex.": (30, 27),
        "zug vex.": (10, 10),
        "fine.": (400, 12),
    }
    examples = [
        (text, i < toxic_count)
        for text, (count, toxic_count) in counts_by_text.items()
        for i in range(count)
    ]
    docs_df = make_documents_df(
        spark,
        [(doc_id, f"{text} {doc_id}") for doc_id, (text, _) in enumerate(examples)],
    )
    labels_df = spark.createDataFrame(
        [(doc_id, int(is_toxic)) for doc_id, (_, is_toxic) in enumerate(examples)],
        LABEL_SCHEMA,
    )
    monkeypatch.setattr(toxicity, "_HITS_PER_TASK", 50)
    results = score_toxicity(
        make_documents_df(spark, list(enumerate(counts_by_text))),
        fit_toxicity_model(docs_df, labels_df),
    ).collect()

    zug_weight, vex_weight, leak = np.meshgrid(
        np.arange(4, 10, 0.05), np.arange(4, 10, 0.05), np.arange(0.002, 0.08, 0.002)
    )
    scores, loss = [], 0.2 * (zug_weight + vex_weight)
    for text, (count, toxic_count) in counts_by_text.items():
        weight_sums = [
            zug_weight * ("zug" in sentence) + vex_weight * ("vex" in sentence)
            for sentence in text.split(".")
        ]
        scores.append(
            1
            - np.exp(-leak)
            * math.prod(
                (1 + math.exp(-6)) / (1 + np.exp(weight_sum - 6))
                for weight_sum in weight_sums
            )
        )
        loss = (
            loss
            - toxic_count * np.log(scores[-1])
            - (count - toxic_count) * np.log(1 - scores[-1])
        )
    assert [row.score for row in results] == pytest.approx(
        [score.flat[loss.argmin()] for score in scores], abs=0.01
    )


def test_selects_all_significant_features(spark):
    toxic_text = random_text(12_000, 1)
    sample_df = make_documents_df(
        spark, [(n, f"{n} {toxic_text}" if n < 5 else str(n)) for n in range(50)]
    )
    assert (
        len(
            toxicity._select_significant_features(
                sample_df.withColumn("toxic", col("doc_id") < 5)
            )
        )
        > 12_000
    )


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    flipped_label = when(in_fold(folds=5, fold=0), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    labels_df = queries.read_corpus_table(spark, small_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    queries.read_corpus_table(spark, small_dir).repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert index_by_doc_id(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == index_by_doc_id(queries.toxicity_scores(spark, small_dir))
