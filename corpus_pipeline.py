"""Pipeline from raw documents to packed training sequences: clean, filter toxicity, deduplicate, mix and pack.

Each stage takes a session, the previous stage's output, and the corpus directory. All stages but the last
preserve their input columns, regardless of name. The first four drop rows without a ``doc_id`` and treat rows
with the same ``doc_id`` as one document. The first stage drops null or empty text; if passed to a later stage,
such text is non-toxic, is never a duplicate, counts as zero words in mixing, and is packed as an end token id.
Long texts are not truncated, ties are broken by the smaller id, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from formcast.llm.jaccard_join import drop_near_duplicates
from formcast.llm.line_frequency import clean_documents
from formcast.llm.mixing import resample_documents
from formcast.llm.queries import (
    read_corpus_table,
    standard_mix,
    standard_packing,
    with_checksums,
)
from formcast.llm.segments import SimilarityConfig
from formcast.llm.toxicity import drop_toxic, fit_toxicity_model
from formcast.session import create_scratch_dir, scratch_scope
from formcast.sources.paths import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and drop documents that are short, repetitive or mostly boilerplate."""
    cleaned = clean_documents(docs, host="source")
    return (
        cleaned.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier using the corpus directory's labels and drop all documents that score as toxic."""
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents, preserving their ids, to match each source's target share of words."""
    return resample_documents(docs, standard_mix(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return the chunks packed into the training sequences."""
    return with_checksums(standard_packing(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a directory's ``documents`` table, writing each stage's output as Parquet to shared storage.

    A stage's scratch tables are deleted as soon as its output is written.
    """
    docs = read_corpus_table(spark, sf_dir)
    scratch_dir = create_scratch_dir(spark)
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(
                table_path(scratch_dir, name), compression="zstd"
            )
        docs = read_corpus_table(spark, scratch_dir, name)
    return docs
