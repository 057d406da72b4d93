"""Detect benchmark contamination in training documents using phrase search over a positional index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
)

from comptoir.llm.corpus import sanitize_text, write_scratch, filter_by_ids
from comptoir.llm.positional_index import PositionalIndex
from comptoir.llm.words import ALPHANUMERIC_TOKENIZER
from comptoir.operators.lookup import lookup
from comptoir.storage.scratch import scratch_folder

_DOCUMENT_KEY = ["segment", "slot"]


def index_documents(documents: DataFrame) -> PositionalIndex:
    """Build an index in the shared scratch folder. To reuse one for later benchmarks, build it in your own folder."""
    return PositionalIndex.build(
        documents, f"{scratch_folder(documents.sparkSession, 'index')}/postings"
    )


def detect_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    *,
    ngram_size: int = 13,
    max_words_per_hit: int = 20,
    slop: int = 0,
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, item_ids, spans, contaminated)`` for each document.

    ``benchmark`` has the columns ``(item_id, text)``. Every word n-gram of an item is searched, or the whole item
    if it has fewer than ``ngram_size`` words. ``spans`` holds the merged word ranges of all matches and ``n_hit``
    the number of words they cover. A document is contaminated if at least ``1 / max_words_per_hit`` of its words
    are covered. A match may contain up to ``slop`` inserted words.

    Null or empty documents are clean, and null or empty items match nothing. ``item_ids`` is sorted and distinct;
    an item with a null id counts toward ``n_hit`` but is not listed.
    """
    items = benchmark.select(
        "item_id", ALPHANUMERIC_TOKENIZER.column(sanitize_text("text")).alias("words")
    )
    ngram_starts = explode(
        sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    ).alias("first")
    ngrams = items.select("*", ngram_starts).select(
        "item_id", F.slice("words", "first", ngram_size).alias("terms")
    )
    phrases = (
        ngrams.select("terms")
        .distinct()
        .withColumn("phrase_id", monotonically_increasing_id())
    )
    phrases = write_scratch(phrases, "phrases")
    matches = index.search(phrases, slop=slop)

    phrase_items = lookup(ngrams.distinct(), phrases, ["terms"]).select(
        "phrase_id", "item_id"
    )
    matched_items = (
        matches.select(*_DOCUMENT_KEY, "phrase_id")
        .distinct()
        .join(phrase_items, "phrase_id")
    )
    matched_items = matched_items.groupBy(*_DOCUMENT_KEY).agg(
        array_sort(collect_set("item_id")).alias("item_ids")
    )
    doc_stats = (
        index.documents()
        .join(matched_items, _DOCUMENT_KEY, "left")
        .join(_merge_spans(matches), _DOCUMENT_KEY, "left")
    )
    n_hit = coalesce("n_hit", lit(0))
    return doc_stats.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        *(coalesce(name, array()).alias(name) for name in ("item_ids", "spans")),
        ((n_hit > 0) & (n_hit * max_words_per_hit >= col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return the uncontaminated documents unchanged; ``options`` are passed to :func:`detect_contamination`."""
    report = detect_contamination(index_documents(documents), benchmark, **options)
    return filter_by_ids(
        documents,
        write_scratch(report.where("contaminated").select("doc_id"), "contaminated"),
        "left_anti",
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_span_starts = matches.withColumn(
        "opens", coalesce(col("start") > prev_max_stop, lit(True))
    )
    spans = (
        with_span_starts.withColumn("span", count_if("opens").over(doc_window))
        .groupBy(*_DOCUMENT_KEY, "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    )
    return spans.groupBy(*_DOCUMENT_KEY).agg(
        array_sort(collect_list(struct("start", "stop"))).alias("spans"),
        F.sum(col("stop") - col("start")).alias("n_hit"),
    )
