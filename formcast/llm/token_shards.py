"""Read and write a tokenized corpus as grammar-compressed shards that support random access.

Shards are stored in Parquet, one per row, sorted by ``doc_id``. Each row contains its document ids and
lengths, and the arrays of its ``Grammar`` serialized as little-endian unsigned integers.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from formcast.llm.batches import runs_to_binary_array, lengths_to_offsets, slice_batches
from formcast.llm.documents import select_texts, deduplicate_by_doc_id
from formcast.llm.grammar import Grammar, compress, symbol_dtype
from formcast.llm.joins import broadcast_if_small
from formcast.llm.ordering import with_exclusive_prefix_sum
from formcast.llm.tokenizing import broadcast_encoder
from formcast.session import materialize_scratch_table

SHARD_SCHEMA = (
    "first_doc_id long, last_doc_id long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    "terminals binary, rules binary, rule_lengths binary, symbols binary, samples binary"
)
DECODED_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"

# Small row groups let readers skip unneeded shards and keep read batches small.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 20,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write Re-Pair shards to the new directory ``path``.

    A shard is flushed at the first document boundary at or after ``shard_tokens`` tokens. Documents are never
    split, so a very long one produces an oversized shard. A null or empty text is encoded as just ``end_id``.
    Rows with a null ``doc_id`` are dropped and the rest are deduplicated by ``doc_id``; other columns are
    ignored. Empty input produces a directory with no shards.
    """
    get_encoder, id_dtype = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)

    def compress_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids = np.empty(0, np.int64)
        lengths = np.empty(0, np.int64)
        token_ids = np.empty(0, id_dtype)
        for batch in slice_batches(batches):
            new_ids, offsets = get_encoder().encode(batch["text"])
            doc_ids = np.concatenate([doc_ids, batch["doc_id"].to_numpy()])
            lengths = np.concatenate([lengths, np.diff(offsets)])
            token_ids = np.concatenate([token_ids, new_ids])
            while len(token_ids) >= shard_tokens:
                doc_offsets = lengths_to_offsets(lengths)
                n_docs = np.searchsorted(doc_offsets, shard_tokens)
                yield _encode_shard(
                    doc_ids[:n_docs], lengths[:n_docs], token_ids[: doc_offsets[n_docs]]
                )
                doc_ids = doc_ids[n_docs:]
                lengths = lengths[n_docs:]
                token_ids = token_ids[doc_offsets[n_docs] :]
        if len(token_ids):
            yield _encode_shard(doc_ids, lengths, token_ids)

    sorted_docs = (
        deduplicate_by_doc_id(select_texts(docs))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    sorted_docs.mapInArrow(compress_shards, SHARD_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).format("parquet").save(path)


def read_token_shards(
    spark: SparkSession, path: str, start: int = 0, stop: int = (1 << 63) - 1
) -> DataFrame:
    """Decode the token range ``start:stop``, by default the whole corpus, into one row per document.

    Each row has ``doc_id``, its ``start`` offset in the corpus, ``n_tokens``, and ``token_ids`` as little-endian
    unsigned 32-bit integers. Documents at either end are clipped to the range. Only grammar rules that
    overlap the range are expanded.
    """

    def decode_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "symbols"):
            for shard in batch.to_pylist():
                yield _decode_shard(shard, start, stop)

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    shard_sizes = shards.select("first_doc_id", "n_tokens")
    shard_offsets = with_exclusive_prefix_sum(
        shard_sizes, ["first_doc_id"], col("n_tokens"), "start"
    )
    overlaps_range = greatest("start", lit(start)) < least(
        col("start") + col("n_tokens"), lit(stop)
    )
    selected_shards = materialize_scratch_table(
        shard_offsets.filter(overlaps_range).drop("n_tokens")
    )
    min_id, max_id = selected_shards.agg(
        F.min("first_doc_id"), F.max("first_doc_id")
    ).first()
    shards = shards.filter(col("first_doc_id").between(min_id, max_id)).join(
        broadcast_if_small(selected_shards), "first_doc_id"
    )
    return shards.mapInArrow(decode_shards, DECODED_SCHEMA)


def grammar_from_shard(shard: dict) -> Grammar:
    """Deserialize the grammar from one row of a shard file. Does not require Spark."""
    terminals = np.frombuffer(shard["terminals"], "<u4")
    rule_lengths = np.frombuffer(shard["rule_lengths"], "<u4")
    dtype = symbol_dtype(len(terminals) + len(rule_lengths))
    return Grammar(
        terminals=terminals,
        rules=np.frombuffer(shard["rules"], dtype).reshape(-1, 2),
        rule_lengths=rule_lengths,
        symbols=np.frombuffer(shard["symbols"], dtype),
        samples=np.frombuffer(shard["samples"], "<u4"),
    )


def _encode_shard(
    doc_ids: np.ndarray, lengths: np.ndarray, token_ids: np.ndarray
) -> pa.RecordBatch:
    row = {
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        "n_tokens": len(token_ids),
    }
    row |= {"doc_ids": doc_ids, "doc_lengths": lengths}
    row |= {
        name: values.tobytes() for name, values in compress(token_ids)._asdict().items()
    }
    return pa.RecordBatch.from_pylist([row])


def _decode_shard(shard: dict, start: int, stop: int) -> pa.RecordBatch:
    offsets = np.clip(
        shard["start"] + lengths_to_offsets(shard["doc_lengths"]), start, stop
    )
    token_ids = grammar_from_shard(shard).extract(
        int(offsets[0]) - shard["start"], int(offsets[-1]) - shard["start"]
    )
    columns = {
        "doc_id": pa.array(shard["doc_ids"], pa.int64()),
        "start": offsets[:-1],
        "n_tokens": np.diff(offsets),
        "token_ids": runs_to_binary_array(token_ids, offsets - offsets[0]).cast(
            pa.binary()
        ),
    }
    return pa.RecordBatch.from_pydict(columns).filter(np.diff(offsets) > 0)
