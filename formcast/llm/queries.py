"""Predefined corpus queries. Each takes a session and a directory with ``documents`` and, for toxicity, ``labels``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    crc32,
    floor,
    left,
    length,
    sha2,
    size,
    when,
)

from formcast.llm import sketches
from formcast.llm.alignment import align_tokens, count_links, score_links
from formcast.llm.byte_pairs import decode_tokens, encode_texts, read_ranks
from formcast.llm.documents import in_fold, select_texts, deduplicate_by_doc_id
from formcast.llm.jaccard_join import find_near_duplicate_groups
from formcast.llm.language import fit_language_model, identify_languages
from formcast.llm.line_frequency import evaluate_quality
from formcast.llm.mixing import mix_sources, cyclic_weights
from formcast.llm.ordering import with_cyclic_lag
from formcast.llm.packing import pack_along_curve
from formcast.llm.piece_counts import count_word_pieces, read_vocabulary
from formcast.llm.segments import SimilarityConfig
from formcast.llm.spelled_tokens import load_tokenizer
from formcast.llm.token_shards import read_token_shards, write_token_shards
from formcast.llm.tokenizing import resolve_tokenizer_path
from formcast.llm.toxicity import fit_toxicity_model, score_toxicity
from formcast.session import create_scratch_dir, materialize_scratch_table
from formcast.sources.paths import table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(table_path(data_dir, name))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, holding out 1 of 5 label folds from training."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = in_fold(folds=5, fold=0)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_sentences",
        "offending",
    )


def grammar_compressed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as Re-Pair token shards, then read back each document's offset, length and checksum."""
    path = table_path(create_scratch_dir(spark), "token_shards")
    write_token_shards(
        read_corpus_table(spark, data_dir),
        path,
        resolve_tokenizer_path("word_bpe_49k.json"),
        end_id=2,
    )
    return read_token_shards(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def line_frequency_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate lines and filter result, using ``source`` as the host."""
    return evaluate_quality(read_corpus_table(spark, data_dir), host="source")


def backoff_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 1 of 3 document folds from training."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = in_fold(folds=3, fold=1)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's word pieces using greedy matching against a 32,000-piece vocabulary."""
    return count_word_pieces(
        read_corpus_table(spark, data_dir),
        read_vocabulary(resolve_tokenizer_path("piece_bpe_32k.model")),
    )


def bottom_k_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document and estimate its similarity to an edited copy and to a neighbouring document.

    The neighbour is the previous document by id, wrapping around from the smallest id to the largest.
    The edited copy has its last third replaced by the start of the neighbour's text.

    Null texts are treated as empty and long texts are not truncated. Rows with a null ``doc_id`` are dropped and the
    rest are deduplicated by ``doc_id``. A single document is its own neighbour, other columns are ignored, and empty
    input gives empty output.
    """
    text = col("text")
    original_sketch = col("sketch")
    edited_sketch = col("edited_sketch")
    docs = deduplicate_by_doc_id(select_texts(read_corpus_table(spark, data_dir)))
    pairs = with_cyclic_lag(
        docs, "doc_id", {"text": text, "sketch": sketches.sketch(text)}
    )
    edit_length = floor(length(text) / 3).cast("int")
    edited_text = concat(
        left(text, length(text) - edit_length), left(col("previous_text"), edit_length)
    )
    pairs = pairs.withColumn("edited_text", edited_text)
    return pairs.withColumn(
        "edited_sketch", sketches.sketch(col("edited_text"))
    ).select(
        "doc_id",
        length(text).cast("long").alias("n_chars"),
        sha2("edited_text", 256).alias("edited_sha256"),
        sketches.to_hex(original_sketch).alias("fingerprint"),
        sketches.to_hex(edited_sketch).alias("edited_fingerprint"),
        sketches.estimate_jaccard(original_sketch, edited_sketch).alias("near_edited"),
        sketches.estimate_jaccard(original_sketch, col("previous_sketch")).alias(
            "near_next"
        ),
        sketches.estimate_containment(original_sketch, edited_sketch).alias(
            "contained_in_edited"
        ),
        sketches.estimate_distinct_count(original_sketch).alias("distinct_shingles"),
    )


def curve_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the pieces with a checksum instead of their token ids."""
    return with_checksums(standard_packing(read_corpus_table(spark, data_dir))).drop(
        "token_ids"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with at least 90% Jaccard similarity on three-word shingles."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir),
        SimilarityConfig(shingle_words=3, percent=90),
    )


def entropy_balanced_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    sampled_words = (col("copies") * col("size")).alias("taken")
    mix = standard_mix(read_corpus_table(spark, data_dir))
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def cross_tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level BPE and SentencePiece tokens, and score the links by corpus frequency."""
    tokenizer_a, tokenizer_b = (
        load_tokenizer(spark, resolve_tokenizer_path(name))
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    )
    aligned = align_tokens(
        read_corpus_table(spark, data_dir),
        tokenizer_a,
        tokenizer_b,
        ["n_a", "n_b", "n_groups", "notation", "links"],
    )
    digest = when(col("n_groups") > 0, sha2("notation", 256)).otherwise("")
    aligned = materialize_scratch_table(
        aligned.withColumn("groups_sha256", digest).drop("notation")
    )
    scored = score_links(aligned, count_links(aligned))
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's multilingual byte-level BPE token count, with digests of its ids and decoded text."""
    ranks = read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    summary_cols = {
        "n_tokens": size("token_ids").cast("long"),
        "ids_sha256": sha2(
            array_join(col("token_ids").cast("array<string>"), ","), 256
        ),
    }
    decoded = decode_tokens(
        encode_texts(read_corpus_table(spark, data_dir), ranks).withColumns(
            summary_cols
        ),
        ranks,
    )
    return decoded.select(
        "doc_id", *summary_cols, sha2("decoded", 256).alias("decoded_sha256")
    )


def standard_mix(docs: DataFrame) -> DataFrame:
    """Mix sources with cyclic weights 3, 1, 2, a budget of 150% of all words, and at most two copies per document."""
    return mix_sources(docs, cyclic_weights([3, 1, 2]), volume=1.5, max_copies=2)


def standard_packing(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2,048 byte-level BPE tokens, with id 1 as the end-of-document token."""
    return pack_along_curve(
        docs,
        resolve_tokenizer_path("byte_bpe_50k.json"),
        end_id=1,
        sequence_length=2048,
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add the CRC-32 of each packed piece's token ids."""
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
        "token_ids",
    )
