"""On-disk storage for token ids, sorted by ``doc_id`` and compressed with a Re-Pair grammar per shard.

A store is a Parquet directory with one row per shard:

================== ========================================================================================
``shard``          shard id, increasing with ``doc_id``
``doc_ids``        ids of the shard's documents, in ascending order
``doc_tokens``     token count of each document, including the end token
``grammars``       one grammar, or several in sequence if a single document is too long for one. Each has
                   ``first_rule`` and the arrays ``left``, ``right``, ``length`` and ``sequence``
================== ========================================================================================

Each uint32 array is stored as four byte planes, least significant first, in a single Zstandard frame.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
)

from comptoir.llm import re_pair
from comptoir.llm.arrays import RaggedArray
from comptoir.llm.corpus import (
    Batches,
    broadcast,
    iter_single_rows,
    rebatch_by_text_size,
    select_texts,
    write_large_rows,
)
from comptoir.llm.encoding import Encoder
from comptoir.operators.lookup import lookup
from comptoir.operators.running import add_running_total

_ARRAY_FIELDS = ("left", "right", "length", "sequence")
_GRAMMAR_TYPE = pa.struct(
    [("first_rule", pa.int64()), *((name, pa.binary()) for name in _ARRAY_FIELDS)]
)
_CONTENT_SCHEMA = (
    "doc_ids array<long>, doc_tokens array<long>, "
    "grammars array<struct<first_rule long, left binary, right binary, length binary, sequence binary>>"
)


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    *,
    end_id: int,
    shard_bytes: int = 6 << 20,
) -> None:
    """Tokenize each text, append ``end_id`` and write a new store with up to ``shard_bytes`` of text per shard.

    Null or empty text is stored as just ``end_id``. Rows with the same ``doc_id`` are adjacent and sorted by text.
    """
    encoder = broadcast(documents.sparkSession, Encoder(tokenizer_path))

    def build_shards(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches, shard_bytes):
            ids = encoder.value.encode(batch["text"]).ended_by(end_id)
            starts = range(0, len(ids.values), re_pair.MAX_IDS)
            grammars = [
                _serialize_grammar(
                    re_pair.compress(ids.values[i : i + re_pair.MAX_IDS])
                )
                for i in starts
            ]
            yield pa.record_batch(
                {
                    "doc_ids": pa.array([batch["doc_id"].to_numpy()]),
                    "doc_tokens": pa.array([ids.lengths]),
                    "grammars": pa.array([grammars], pa.list_(_GRAMMAR_TYPE)),
                }
            )

    sorted_texts = (
        select_texts(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    shards = sorted_texts.mapInArrow(build_shards, _CONTENT_SCHEMA).select(
        monotonically_increasing_id().alias("shard"), "*"
    )
    write_large_rows(shards, path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(shard, slot, doc_id, token_ids)`` for each document, with token ids packed as little-endian uint32."""

    def decompress_shards(batches: Batches) -> Batches:
        for shard in _rows(batches):
            ids = RaggedArray.from_lengths(
                _Shard(shard["grammars"]).ids(0, sum(shard["doc_tokens"])),
                shard["doc_tokens"],
            )
            yield pa.record_batch(
                {
                    "shard": np.full(len(ids), shard["shard"]),
                    "slot": np.arange(len(ids), dtype=np.int32),
                    "doc_id": shard["doc_ids"],
                    "token_ids": ids.to_arrow(),
                }
            )

    return _read_shards(spark, path).mapInArrow(
        decompress_shards, "shard long, slot int, doc_id long, token_ids binary"
    )


def read_document_index(spark: SparkSession, path: str) -> DataFrame:
    """Return the location of each document without decompressing any tokens.

    The columns are ``shard``, ``slot``, ``doc_id``, ``n_tokens``, and the document's token offset within its
    shard (``shard_start``) and within the whole store (``start``).
    """

    def list_documents(batches: Batches) -> Batches:
        for shard in _rows(batches):
            lengths = np.array(shard["doc_tokens"])
            offsets = np.cumsum(lengths) - lengths
            yield pa.record_batch(
                {
                    "shard": np.full(len(lengths), shard["shard"]),
                    "slot": np.arange(len(lengths), dtype=np.int32),
                    "doc_id": shard["doc_ids"],
                    "n_tokens": lengths,
                    "shard_start": offsets,
                    "start": shard["reached"] - lengths.sum() + offsets,
                }
            )

    shard_token_count = aggregate(
        "doc_tokens", lit(0).cast("long"), lambda acc, length: acc + length
    )
    shard_metadata = _read_shards(spark, path).select("shard", "doc_ids", "doc_tokens")
    return add_running_total(
        shard_metadata, [], ["shard"], shard_token_count, "reached"
    ).mapInArrow(
        list_documents,
        "shard long, slot int, doc_id long, n_tokens long, shard_start long, start long",
    )


def read_spans(spark: SparkSession, path: str, spans: DataFrame) -> DataFrame:
    """Add ``token_ids`` to each distinct ``(doc_id, start, length)`` span, expanding only the rules it overlaps.

    Spans are clipped to document bounds. Spans with a null field or an unknown ``doc_id`` are dropped.
    """
    unique_spans = (
        spans.select(
            *(col(name).cast("long") for name in ("doc_id", "start", "length"))
        )
        .dropna()
        .distinct()
    )
    indexed_spans = unique_spans.join(
        read_document_index(spark, path).drop("start"), "doc_id"
    )
    start = least(greatest("start", lit(0)), "n_tokens")
    stop = least(greatest(col("start") + col("length"), start), "n_tokens")
    bounds = [
        (col("shard_start") + start).alias("first"),
        (col("shard_start") + stop).alias("stop"),
    ]
    # Batch the reads of a hot shard to bound the number of token ids per request.
    cost = col("stop") - col("first") + 64
    indexed_spans = indexed_spans.select(
        "shard", "slot", *unique_spans.columns, *bounds
    )
    requests = (
        add_running_total(
            indexed_spans, ["shard"], ["slot", "start", "length"], cost, "cost"
        )
        .groupBy("shard", expr(f"cost div {re_pair.MAX_IDS}").alias("turn"))
        .agg(
            collect_list(struct(*unique_spans.columns, "first", "stop")).alias("spans")
        )
    )

    def decompress_spans(batches: Batches) -> Batches:
        for request in _rows(batches):
            shard = _Shard(request["grammars"])
            span_columns = {
                name: [span[name] for span in request["spans"]]
                for name in ("doc_id", "start", "length")
            }
            ids = [
                shard.ids(span["first"], span["stop"]).tobytes()
                for span in request["spans"]
            ]
            yield pa.record_batch({**span_columns, "token_ids": ids})

    with_grammars = lookup(
        requests,
        _read_shards(spark, path).select("shard", "grammars"),
        ["shard"],
        how="inner",
    )
    return with_grammars.mapInArrow(
        decompress_spans, "doc_id long, start long, length long, token_ids binary"
    )


class _Shard:
    """Exposes a shard's serialized grammars as one contiguous sequence of token ids."""

    def __init__(self, grammars: list[dict]) -> None:
        self._parts = [
            re_pair.Expander(_deserialize_grammar(grammar)) for grammar in grammars
        ]

    def ids(self, start: int, stop: int) -> np.ndarray:
        chunks = []
        for expander in self._parts:
            chunks.append(expander.ids(*np.clip([start, stop], 0, len(expander))))
            start = start - len(expander)
            stop = stop - len(expander)
        return np.concatenate(chunks)


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"shard long, {_CONTENT_SCHEMA}").parquet(path)


def _rows(batches: Batches) -> Iterator[dict]:
    return (row.to_pylist()[0] for row in iter_single_rows(batches))


def _serialize_grammar(grammar: re_pair.Grammar) -> dict:
    def compress(values: np.ndarray) -> bytes:
        return zstandard.compress(
            values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
        )

    return {
        "first_rule": grammar.first_rule,
        **{name: compress(getattr(grammar, name)) for name in _ARRAY_FIELDS},
    }


def _deserialize_grammar(serialized: dict) -> re_pair.Grammar:
    def decompress(frame: bytes) -> np.ndarray:
        planes = np.frombuffer(zstandard.decompress(frame), np.uint8).reshape(4, -1)
        return np.stack(planes, axis=1).view("<u4").ravel()

    return re_pair.Grammar(
        serialized["first_rule"],
        *(decompress(serialized[name]) for name in _ARRAY_FIELDS),
    )
