"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is partitioned by document: a *segment* holds the postings of a few megabytes of text, so even the
most frequent term has a bounded posting list, and building the index needs no shuffle. It is stored as a Parquet
directory with one row per segment and term. ``gaps`` holds the term's delta-encoded positions in the
segment, as little-endian unsigned 32-bit integers. The row with the empty term lists the segment's documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    posexplode,
    size,
    xxhash64,
)

from comptoir.llm.arrays import RaggedArray, bounded_slices, distinct, spans
from comptoir.llm.corpus import (
    Batches,
    broadcast,
    low_footprint_writes,
    write_scratch,
    rebatch_by_text_size,
    select_texts,
)
from comptoir.llm.words import ALPHANUMERIC_TOKENIZER, TokenizedTexts
from comptoir.operators.frames import create_literal_df, union_all

_SCHEMA = (
    "segment long, term string, gaps binary, doc_ids array<long>, doc_words array<long>"
)
_MATCHES_SCHEMA = (
    "segment long, slot int, doc_id long, phrase_id long, start long, stop long"
)
_CANDIDATES_PER_STEP = 1 << 19
_POSITION_MASK = 0xFFFFFFFF


class PositionalIndex:
    """A persisted index. Terms are alphanumeric runs with A-Z lower-cased; non-ASCII characters count as letters."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._rows = spark.read.schema(_SCHEMA).parquet(path)

    @classmethod
    def build(
        cls, documents: DataFrame, path: str, segment_bytes: int = 8 << 20
    ) -> PositionalIndex:
        """Index every word of every document into a new directory. Null or empty texts are recorded with no words."""

        def build_segments(batches: Batches) -> Batches:
            for batch_index, batch in enumerate(
                rebatch_by_text_size(batches, segment_bytes)
            ):
                yield from _build_segment_rows(
                    TaskContext.get().partitionId() << 32 | batch_index, batch
                )

        options = {
            "compression": "zstd",
            "parquet.compression.codec.zstd.level": "1",
            "parquet.block.size": 32 << 20,
        }
        with low_footprint_writes(documents.sparkSession):
            select_texts(documents).mapInArrow(build_segments, _SCHEMA).write.options(
                **options
            ).parquet(path)
        return cls(documents.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return ``(segment, slot, doc_id, n_words)``; ``(segment, slot)`` is unique even if ids are duplicated."""
        exploded_docs = posexplode(arrays_zip("doc_ids", "doc_words")).alias(
            "slot", "document"
        )
        rows = self._rows.where("term = ''").select("segment", exploded_docs)
        return rows.selectExpr(
            "segment",
            "slot",
            "document.doc_ids as doc_id",
            "document.doc_words as n_words",
        )

    def search(
        self, phrases: DataFrame, *, slop: int = 0, block_bytes: int = 64 << 20
    ) -> DataFrame:
        """Return all matches of each ``(phrase_id, terms)`` row as ``(segment, slot, doc_id, phrase_id, start, stop)``.

        A match has the terms in order within one document, with at most ``slop`` intervening words in total.
        ``start`` and ``stop`` are word offsets in the document; only the shortest match per start is returned.
        Phrases are broadcast in blocks of about ``block_bytes``. A phrase with no terms never matches.
        """
        phrases = phrases.select("phrase_id", "terms").where("size(terms) > 0")
        total_bytes = (
            phrases.agg(
                F.sum(octet_length(concat_ws("", "terms")) + 4 * size("terms"))
            ).first()[0]
            or 0
        )
        num_blocks = total_bytes // block_bytes + 1
        block_id = pmod(xxhash64("phrase_id"), lit(num_blocks))
        return union_all(
            self._search_block(phrases.where(block_id == i), slop)
            for i in range(num_blocks)
        )

    def _search_block(self, phrases: DataFrame, slop: int) -> DataFrame:
        spark = phrases.sparkSession
        phrase_table = phrases.toArrow()
        term_lists = phrase_table["terms"].combine_chunks()
        encoded = term_lists.flatten().fill_null("").dictionary_encode()
        codes = RaggedArray.from_lengths(
            encoded.indices.to_numpy().astype(np.int64),
            term_lists.value_lengths().to_numpy(),
        )
        broadcast_phrases = broadcast(
            spark,
            (phrase_table["phrase_id"], TokenizedTexts(encoded.dictionary, codes)),
        )

        def search_segment(rows: pa.Table) -> pa.Table:
            return _search_segment(rows, *broadcast_phrases.value, slop)

        terms = phrases.select(explode("terms").alias("term")).union(
            create_literal_df(spark, [[""]], "term string")
        )
        index_rows = self._rows.join(F.broadcast(terms.distinct()), "term", "left_semi")
        return write_scratch(
            index_rows.groupBy("segment").applyInArrow(search_segment, _MATCHES_SCHEMA),
            "matches",
        )


def _build_segment_rows(segment: int, batch: pa.RecordBatch) -> Batches:
    words = ALPHANUMERIC_TOKENIZER.split(batch["text"])
    keys = words.codes.values.astype(np.int64) << 32 | np.arange(
        len(words.codes.values)
    )
    keys.sort()
    counts = np.bincount(words.codes.values, minlength=len(words.vocabulary))
    positions = RaggedArray.from_lengths(keys.astype("<u4"), counts[counts > 0])
    gaps = np.diff(positions.values, prepend=np.uint32(0))
    gaps[positions.offsets[:-1]] = positions.values[positions.offsets[:-1]]

    names = ["segment", "term", "gaps", "doc_ids", "doc_words"]
    yield pa.record_batch(
        [[segment], [""], [b""], [batch["doc_id"].to_numpy()], [words.codes.lengths]],
        names,
    )
    terms = words.vocabulary.filter(counts > 0)
    nulls = pa.nulls(len(positions), pa.list_(pa.int64()))
    if len(terms):
        yield pa.record_batch(
            [
                np.full(len(terms), segment),
                terms,
                positions.holding(gaps).to_arrow(),
                nulls,
                nulls,
            ],
            names,
        )


@dataclass(frozen=True)
class _Postings:
    """Posting lists of the query terms in one segment, as one sorted array of ``term << 32 | position``."""

    lists: RaggedArray

    @classmethod
    def decode(cls, rows: pa.Table, vocabulary: pa.Array) -> _Postings:
        encoded_gaps = rows["gaps"].take(
            pc.index_in(vocabulary, value_set=rows["term"].combine_chunks())
        )
        gaps = RaggedArray.from_binary(
            encoded_gaps.fill_null(b"").combine_chunks(), "<u4"
        )
        prefix_sums = np.concatenate([[0], np.cumsum(gaps.values, dtype=np.int64)])
        bases = (np.arange(len(gaps)) << 32) - prefix_sums[gaps.offsets[:-1]]
        return cls(gaps.holding(prefix_sums[1:] + np.repeat(bases, gaps.lengths)))

    def distance(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the distance from each position to the term's next occurrence, or a value above any slop if none."""
        search_keys = (terms << 32) + positions
        distances = (
            self.lists.values.take(
                np.searchsorted(self.lists.values, search_keys), mode="clip"
            )
            - search_keys
        )
        return np.where(distances < 0, _POSITION_MASK, distances)


def _search_segment(
    rows: pa.Table, phrase_ids: pa.Array, phrases: TokenizedTexts, slop: int
) -> pa.Table:
    postings, terms = _Postings.decode(rows, phrases.vocabulary), phrases.codes
    frequencies = postings.lists.lengths
    candidate_phrases = np.flatnonzero(
        terms.holding((frequencies == 0)[terms.values]).sums() == 0
    )
    terms = terms.take(candidate_phrases)
    rarest_first = terms.holding(
        np.lexsort((frequencies[terms.values], terms.owners()))
    )
    costs = frequencies[terms.values[rarest_first.values[terms.offsets[:-1]]]] * (
        slop + 1
    )
    matches = [
        _intersect_postings(
            postings, terms, rarest_first, np.arange(chunk.start, chunk.stop), slop
        )
        for chunk in bounded_slices(costs, _CANDIDATES_PER_STEP)
    ]
    phrase, start, stop = np.concatenate([np.empty((3, 0), np.int64), *matches], axis=1)

    doc_metadata = rows.filter(pc.equal(rows["term"], ""))
    doc_ids, doc_lengths = (
        doc_metadata[name][0].values.to_numpy() for name in ("doc_ids", "doc_words")
    )
    doc_ends = np.cumsum(doc_lengths)
    slots = np.searchsorted(doc_ends, start, "right")
    doc_starts = (doc_ends - doc_lengths)[slots]
    columns = {
        "segment": pa.repeat(rows["segment"][0], len(slots)),
        "slot": slots.astype(np.int32),
        "doc_id": doc_ids[slots],
        "phrase_id": phrase_ids.take(candidate_phrases[phrase]),
        "start": start - doc_starts,
        "stop": stop - doc_starts,
    }
    return pa.table(columns).filter(stop <= doc_ends[slots])


def _intersect_postings(
    postings: _Postings,
    terms: RaggedArray,
    rarest_first: RaggedArray,
    phrase_indices: np.ndarray,
    slop: int,
) -> np.ndarray:
    """Return ``(phrase, start, stop)`` matches by intersecting offset-adjusted posting lists, rarest term first."""
    phrase_offsets = terms.offsets
    lengths = terms.lengths
    rarest_indices = rarest_first.values[phrase_offsets[phrase_indices]]
    anchors = postings.lists.take(terms.values[rarest_indices])
    max_starts = (anchors.values & _POSITION_MASK) - np.repeat(
        rarest_indices - phrase_offsets[phrase_indices], anchors.lengths
    )
    num_starts = np.clip(max_starts + 1, 0, slop + 1)
    candidates = distinct(
        np.repeat(phrase_indices[anchors.owners()], num_starts) << 32
        | spans(max_starts - num_starts + 1, num_starts)
    )
    phrase = candidates >> 32
    start = candidates & _POSITION_MASK

    for rank in range(1, lengths[phrase_indices].max()):
        term_indices = rarest_first.values[
            phrase_offsets[phrase] + np.minimum(rank, lengths[phrase] - 1)
        ]
        within_slop = (
            postings.distance(
                terms.values[term_indices],
                start + term_indices - phrase_offsets[phrase],
            )
            <= slop
        )
        phrase = phrase[within_slop]
        start = start[within_slop]

    # Each term is within slop of its expected position. Scan the terms in order to count the total words skipped.
    skipped = np.zeros_like(start)
    for offset in range(lengths[phrase_indices].max() if slop else 0):
        active = np.flatnonzero((offset < lengths[phrase]) & (skipped <= slop))
        distances = postings.distance(
            terms.values[phrase_offsets[phrase[active]] + offset],
            (start + skipped)[active] + offset,
        )
        skipped[active] += distances if offset else np.sign(distances) * (slop + 1)
    return np.stack([phrase, start, start + lengths[phrase] + skipped])[
        :, skipped <= slop
    ]
