"""Detect each file's licence from its own notice, falling back to the nearest ancestor directory's licence file."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    max_by,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from comptoir.llm.arrays import (
    RaggedArray,
    bounded_slices,
    distinct,
    find_in_sorted,
    find_runs,
    spans,
)
from comptoir.llm.corpus import (
    Batches,
    broadcast,
    write_scratch,
    rebatch_by_text_size,
    select_texts,
)
from comptoir.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    SEE_LICENSE_FILE,
    LicenseTemplate,
    default_templates,
)
from comptoir.llm.words import ALPHANUMERIC_TOKENIZER
from comptoir.operators.lookup import lookup

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un|mit-)?licen[sc]e|copying|copyright)"
    r"([-_][\w-]+(\.\d+)*|\.(apache|bsd|mit|l?gpl|lesser|lib)|([-_.][\w.-]+)?\.(txt|md|rst))?\z"
)
# A title's version is often on the next line with a date, so block prefixes of these word counts are also candidates.
_TITLE_WORD_COUNTS = np.arange(4, 9)
_FALLBACK_RANK = {SEE_LICENSE_FILE: 1, ALL_RIGHTS_RESERVED: 2}


def scan_licenses(
    files: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = 0.7,
) -> DataFrame:
    """Return ``(doc_id, path, license, similarity, origin, license_path)`` for each ``(doc_id, path, text)`` row.

    ``origin`` is ``own`` if a passage of the file has a cosine similarity of at least ``threshold`` to a template.
    It is ``inherited`` if the licence comes from a LICENSE or COPYING file in the nearest directory that has one;
    if there are several, the best match is used. It is ``unrecognised`` if that file matches no template:
    an unknown licence does not fall back to a higher directory. Otherwise it is ``none``. A file whose header
    refers to the licence file inherits that licence, even if the header also reserves all rights.

    Paths are separated by ``/`` and should start with the repository. A null path inherits nothing, and a null
    or empty text has no licence of its own.
    """
    matches = write_scratch(match_licenses(files, templates, threshold), "licenses")
    own_license_cols = {
        name: when(col("license") != SEE_LICENSE_FILE, col(name))
        for name in ("license", "similarity")
    }
    with_directory = matches.withColumns(
        {**own_license_cols, "directory": _directory_parts(col("path"))}
    )
    license_info = struct("similarity", "license", col("path").alias("license_path"))
    license_files = with_directory.where(col("path").rlike(_LICENSE_FILE_PATTERN))
    license_files = license_files.groupBy(col("directory").alias("ancestor")).agg(
        F.max(license_info).alias("above")
    )

    ancestors = transform(
        sequence(lit(0), size("directory")),
        lambda depth: F.slice("directory", 1, depth),
    )
    directories = (
        with_directory.select("directory")
        .dropna()
        .distinct()
        .withColumn("ancestor", explode(ancestors))
    )
    nearest_licenses = lookup(directories, license_files, ["ancestor"], how="inner")
    nearest_licenses = nearest_licenses.groupBy("directory").agg(
        max_by("above", size("ancestor")).alias("above")
    )

    has_own_license = col("license").isNotNull()
    origin = (
        when(has_own_license, "own")
        .when(col("above.license").isNotNull(), "inherited")
        .when(col("above").isNotNull(), "unrecognised")
        .otherwise("none")
    )
    return (
        lookup(with_directory, nearest_licenses, ["directory"])
        .withColumns(
            {
                "found": when(has_own_license, license_info).otherwise(col("above")),
                "origin": origin,
            }
        )
        .select(
            "doc_id",
            "path",
            "found.license",
            "found.similarity",
            "origin",
            "found.license_path",
        )
    )


def match_licenses(
    files: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = 0.7,
) -> DataFrame:
    """Return ``(doc_id, path, license, similarity)`` by matching licence notices anywhere in each file's own text."""
    matcher = broadcast(
        files.sparkSession, TemplateMatcher(templates or default_templates())
    )

    def match_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            licenses, similarities = matcher.value.match(batch["text"], threshold)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "path": batch["path"],
                    "license": licenses,
                    "similarity": similarities,
                }
            )

    texts = select_texts(files, col("path").cast("string"))
    return texts.mapInArrow(
        match_batches, "doc_id long, path string, license string, similarity double"
    )


class TemplateMatcher:
    """An inverted index of licence templates, stored as sparse TF-IDF vectors over unigrams and bigrams.

    Document frequency counts distinct licences, not template variants. Out-of-vocabulary terms get the maximum
    IDF, which lowers a passage's similarity to every template.
    """

    def __init__(self, templates: Sequence[LicenseTemplate]) -> None:
        self._licenses = pa.array([template.license for template in templates])
        self._vagueness = np.array(
            [_FALLBACK_RANK.get(template.license, 0) for template in templates]
        )
        words = ALPHANUMERIC_TOKENIZER.split(
            pa.array([template.text for template in templates])
        )
        self._vocabulary = words.vocabulary
        rows, terms, counts = _count_terms(words.codes)
        self._terms = distinct(terms)
        _, columns = find_in_sorted(self._terms, terms)
        encoded_licenses = self._licenses.dictionary_encode()
        doc_frequencies = np.bincount(
            distinct(columns << 32 | encoded_licenses.indices.to_numpy()[rows]) >> 32
        )
        self._rarities = 1 + np.log(
            (1 + len(encoded_licenses.dictionary)) / (1 + np.append(doc_frequencies, 0))
        )

        rows, columns, weights = self._vectors(words.codes)
        term_order = np.argsort(columns, kind="stable")
        self._templates = RaggedArray.from_lengths(
            rows[term_order], np.bincount(columns)
        )
        self._weights = self._templates.holding(weights[term_order])

    def match(self, texts: pa.Array, threshold: float) -> tuple[pa.Array, pa.Array]:
        """Return each text's licence and similarity, or nulls if no template matches.

        The first block of lines that matches a specific licence is used, since later blocks are cited licences or
        belong to bundled code. Its passages are ranked by similarity times length. Generic notices are a fallback.
        """
        passages, text_indices, block_ids = self._passages(texts)
        best_templates = np.zeros(len(passages), np.int64)
        similarity = np.zeros(len(passages))
        for chunk in bounded_slices(passages.lengths * len(self._licenses), 1 << 21):
            cosines = self.cosines(passages.take(np.arange(chunk.start, chunk.stop)))
            best_templates[chunk], similarity[chunk] = cosines.argmax(
                axis=1
            ), cosines.max(axis=1)

        matches = np.flatnonzero(similarity >= threshold)
        sort_keys = (
            -similarity * passages.lengths,
            block_ids,
            self._vagueness[best_templates],
            text_indices,
        )
        ranked = matches[np.lexsort([key[matches] for key in sort_keys])]
        top_matches = ranked[find_runs(text_indices[ranked])[0]]
        match_indices = pc.index_in(
            pa.array(np.arange(len(texts))),
            value_set=pa.array(text_indices[top_matches]),
        )
        return self._licenses.take(best_templates[top_matches]).take(
            match_indices
        ), pa.array(similarity[top_matches]).take(match_indices)

    def cosines(self, passages: RaggedArray) -> np.ndarray:
        """Return the passage-by-template cosine similarity matrix, multiplying only the shared terms."""
        rows, columns, weights = self._vectors(passages)
        templates = self._templates.take(columns)
        flat_indices = (
            np.repeat(rows * len(self._licenses), templates.lengths) + templates.values
        )
        products = self._weights.take(columns).values * np.repeat(
            weights, templates.lengths
        )
        return (
            np.bincount(flat_indices, products, len(passages) * len(self._licenses))
            .round(9)
            .reshape(len(passages), -1)
        )

    def _vectors(
        self, passages: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalised TF-IDF vectors as ``(row, term, weight)``, keeping only terms found in the templates."""
        rows, terms, counts = _count_terms(passages)
        known, columns = find_in_sorted(self._terms, terms)
        weights = np.full(len(terms), self._rarities[-1])
        weights[known] = self._rarities[columns]
        weights *= 1 + np.log(counts)
        return (
            rows[known],
            columns,
            weights[known] / np.sqrt(np.bincount(rows, weights**2))[rows[known]],
        )

    def _passages(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
        """Return the candidate passages with their text indices and block ids.

        Candidates are lines with at least half their words in the template vocabulary, blocks of consecutive
        such lines, and title-length word sequences from the start of each block.
        """
        split_texts = pc.split_pattern(texts, "\n")
        words = ALPHANUMERIC_TOKENIZER.split(split_texts.values)
        word_ids = (
            pa.concat_arrays([self._vocabulary, words.vocabulary])
            .dictionary_encode()
            .indices.to_numpy()
        )
        lines = words.codes.holding(
            word_ids[len(self._vocabulary) :][words.codes.values]
        )

        nonempty_lines = np.flatnonzero(lines.lengths)
        is_candidate = (
            2 * lines.holding(lines.values < len(self._vocabulary)).sums()
            >= lines.lengths
        )[nonempty_lines]
        text_indices = split_texts.value_parent_indices().to_numpy()[
            nonempty_lines[is_candidate]
        ]
        starts = lines.offsets[nonempty_lines[is_candidate]]
        stops = lines.offsets[nonempty_lines[is_candidate] + 1]
        block_starts, line_counts = find_runs(
            np.cumsum(~is_candidate)[is_candidate] + text_indices
        )
        block_lengths = stops[block_starts + line_counts - 1] - starts[block_starts]
        remaining_words = (
            lines.offsets[
                split_texts.offsets.to_numpy()[text_indices[block_starts] + 1]
            ]
            - starts[block_starts]
        )
        is_multiline = (line_counts > 1)[:, None] | (
            block_lengths[:, None] < _TITLE_WORD_COUNTS
        )
        title_blocks, title_indices = np.nonzero(
            is_multiline & (remaining_words[:, None] >= _TITLE_WORD_COUNTS)
        )

        first_lines = np.concatenate(
            [
                np.arange(len(starts)),
                block_starts[line_counts > 1],
                block_starts[title_blocks],
            ]
        )
        lengths = np.concatenate(
            [
                stops - starts,
                block_lengths[line_counts > 1],
                _TITLE_WORD_COUNTS[title_indices],
            ]
        )
        passages = RaggedArray.from_lengths(
            lines.values[spans(starts[first_lines], lengths)], lengths
        )
        return (
            passages,
            text_indices[first_lines],
            np.searchsorted(block_starts, first_lines, "right"),
        )


def _count_terms(passages: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(row, term, count)`` for the unigrams and bigrams of each passage."""
    words = passages.values.astype(np.int64)
    rows = passages.owners()
    same_row = rows[:-1] == rows[1:]
    terms, codes = np.unique(
        np.concatenate([words, ((words[:-1] + 1) << 32 | words[1:])[same_row]]),
        return_inverse=True,
    )
    keys = np.sort(np.concatenate([rows, rows[1:][same_row]]) << 32 | codes)
    starts, counts = find_runs(keys)
    return keys[starts] >> 32, terms[keys[starts] & 0xFFFFFFFF], counts


def _directory_parts(path: Column) -> Column:
    """Return the directory components of a file path."""
    return F.filter(
        split(regexp_replace(path, r"(?:^|/)[^/]*+\z", ""), "/"),
        lambda name: ~name.isin("", "."),
    )
