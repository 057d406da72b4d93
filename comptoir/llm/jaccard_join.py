"""Self-join of a corpus on the Jaccard similarity of word shingles.

1. Documents with identical shingle sets are collapsed into one node, so duplicates add no further cost.
2. The Chosen Path algorithm finds clusters of candidate nodes (:mod:`comptoir.llm.chosen_path`).
3. In a large component of near-duplicates, nodes close enough to its consensus set are all linked to each other by
   the triangle inequality. Links within such a *core* are counted without pairwise comparisons. If link counts
   are not needed, any connected subgraph of the component can serve as a core, however sparse it is.
4. The remaining candidates are partitioned into size-bounded *stripes*. Each node pair belongs to exactly one pair
   of stripes, a *tile*, where it is verified on the full shingle sets and counted once, however often it was found.
5. Cores and tiles emit a link count and one edge per node, which is enough to compute the connected components.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from comptoir.llm.arrays import (
    RaggedArray,
    find_in_sorted,
    find_runs,
    splitmix64,
    label_connected_components,
    spans,
)
from comptoir.llm.chosen_path import (
    find_candidate_clusters,
    compute_parity_bits,
    compute_minhash_sketches,
)
from comptoir.llm.corpus import (
    Batches,
    write_scratch,
    rebatch_by_text_size,
    select_texts,
    filter_by_ids,
)
from comptoir.llm.words import WHITESPACE_TOKENIZER
from comptoir.operators.components import connected_components
from comptoir.operators.lookup import semi_join, lookup

_STRIPE_SHINGLES = 1 << 19
_SHINGLES_PER_PRODUCT = 4096


def cluster_near_duplicates(
    documents: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    recall: float = 0.99,
    bucket_limit: int = 128,
    stripe_size: int = 512,
    count_links: bool = True,
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, class_id, n_links, class_size, kept)`` for each document.

    Two documents are linked if the Jaccard similarity of their ``width``-word shingle sets is at least
    ``threshold``; ``n_links`` counts a document's neighbors, including exact duplicates. A class is a connected
    component, identified by its smallest id, which is marked ``kept``. There are no false positives. A pair exactly
    at the threshold is found with probability ``recall`` in the largest buckets, and with much higher probability
    elsewhere. If ``count_links`` is false, ``n_links`` is omitted and documents already known to be in the same
    class are not compared.

    Texts are split on whitespace, with A-Z lowercased. A text with fewer than ``width`` words is a single
    shingle, so it only matches texts with the same words; null, empty and whitespace-only texts form one class.
    """
    texts = select_texts(documents).withColumn("text_hash", xxhash64("text"))
    sketches = write_scratch(_sketch_texts(texts, width), "sketches")
    representative = F.min(
        struct("doc_id", "text_hash", "size", "parity", "sketch")
    ).alias("first")
    nodes = sketches.groupBy("digest").agg(representative, count("*").alias("copies"))
    nodes = write_scratch(
        nodes.select(
            monotonically_increasing_id().alias("node"), "digest", "copies", "first.*"
        ),
        "sets",
    )

    clusters = write_scratch(
        find_candidate_clusters(nodes, threshold, recall, bucket_limit), "clusters"
    )
    verified_links = write_scratch(
        _find_links(clusters, nodes, texts, width, threshold, stripe_size, count_links),
        "links",
    )

    link_counts = verified_links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(
        verified_links.select(col("node").alias("a"), col("partner").alias("b"))
    )
    linked_nodes = (
        nodes.select("node", "digest", "doc_id", "copies")
        .join(link_counts, "node")
        .join(components, "node")
    )
    classes = linked_nodes.groupBy("component").agg(
        F.min("doc_id").alias("class_id"), F.sum("copies").alias("class_size")
    )
    linked_nodes = lookup(linked_nodes, classes, ["component"]).select(
        "digest", "links", "class_id", "class_size"
    )
    node_classes = lookup(nodes, linked_nodes, ["digest"]).select(
        "digest",
        coalesce("class_id", "doc_id").alias("class_id"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("class_size", "copies").alias("class_size"),
    )
    doc_classes = lookup(
        sketches.select("doc_id", "digest"), node_classes, ["digest"]
    ).drop("digest")
    doc_classes = doc_classes.withColumn("kept", col("doc_id") == col("class_id"))
    return doc_classes if count_links else doc_classes.drop("n_links")


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Return the rows with the smallest id in each class, unchanged.

    ``options`` are passed to :func:`cluster_near_duplicates`.
    """
    return filter_by_ids(
        documents,
        cluster_near_duplicates(documents, count_links=False, **options).where("kept"),
    )


def compute_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the sorted, distinct 64-bit hashes of each text's shingles."""
    words = WHITESPACE_TOKENIZER.split(texts)
    padded_lengths = np.maximum(words.codes.lengths, width)
    starts = np.cumsum(padded_lengths) - padded_lengths
    padded_hashes = np.zeros(padded_lengths.sum(), np.uint64)
    padded_hashes[spans(starts, words.codes.lengths)] = words.vocabulary_hashes()[
        words.codes.values
    ]

    rolling_hashes = np.zeros(len(padded_hashes) - width + 1, np.uint64)
    for offset in range(width):
        rolling_hashes *= 0x9E3779B97F4A7C15
        rolling_hashes += padded_hashes[offset : offset + len(rolling_hashes)]
    counts = padded_lengths - width + 1
    shingles = RaggedArray.from_lengths(
        splitmix64(rolling_hashes[spans(starts, counts)]), counts
    )
    for start, stop in pairwise(shingles.offsets.tolist()):
        shingles.values[start:stop].sort()
    is_first = np.concatenate([[True], shingles.values[1:] != shingles.values[:-1]])
    is_first[shingles.offsets[:-1]] = True
    return shingles.where(is_first)


def _sketch_texts(texts: DataFrame, width: int) -> DataFrame:
    def sketch_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            sets = compute_shingle_sets(batch["text"], width)
            sketches = compute_minhash_sketches(sets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "digest": list(
                        map(xxhash.xxh3_128_digest, sets.to_arrow().to_pylist())
                    ),
                    "size": sets.lengths,
                    "parity": compute_parity_bits(sketches),
                    "sketch": [row.tobytes() for row in sketches],
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, text_hash long, digest binary, size long, parity long, sketch binary",
    )


def _find_links(
    clusters: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: float,
    stripe_size: int,
    count_links: bool,
) -> DataFrame:
    """Return ``(node, partner, links)`` per core or tile where a node has links; ``partner`` is in the same class."""
    components = connected_components(
        clusters.select(col("anchor").alias("a"), col("node").alias("b"))
    )
    members = write_scratch(
        components.join(nodes.drop("sketch", "parity"), "node"), "candidates"
    )
    # The candidates grow with the corpus, so they are never broadcast; a shuffle hash join avoids sorting the texts.
    member_texts = texts.join(
        members.hint("shuffle_hash"), ["doc_id", "text_hash"]
    ).dropDuplicates(["node"])
    sets = write_scratch(_shingle_members(member_texts, width), "shingles")

    large_components = _assign_stripes(members, ["component"], stripe_size).where(
        "stripes > 1"
    )
    if count_links:
        cores = _find_consensus_cores(
            large_components.select("node", "stripe").join(sets, "node"), threshold
        )
    else:
        cores = _find_connected_cores(large_components, sets, threshold, stripe_size)
    members = lookup(members, write_scratch(cores, "cores"), ["node"])
    core_keys = ["component", "core"]
    members = write_scratch(_assign_stripes(members, core_keys, stripe_size), "stripes")
    core_stats = members.groupBy(*core_keys).agg(
        F.min("node").alias("partner"), F.sum("copies").alias("documents")
    )
    core_links = lookup(members, core_stats, core_keys, how="inner").selectExpr(
        "node", "partner", "documents - copies as links"
    )
    return core_links.union(
        _verified(_assign_tiles(clusters, members).join(sets, "node"), threshold)
    )


def _shingle_members(members: DataFrame, width: int) -> DataFrame:
    def shingle_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            yield batch.drop_columns("text").append_column(
                "shingles", compute_shingle_sets(batch["text"], width).to_arrow()
            )

    return members.select("node", "copies", "text").mapInArrow(
        shingle_batches, "node long, copies long, shingles binary"
    )


def _assign_stripes(
    members: DataFrame, group_keys: list[str], stripe_size: int
) -> DataFrame:
    """Hash-partition each group, adding the ``stripes`` needed for its nodes and shingles and each node's ``stripe``."""
    stripe_count = ceil(
        greatest(count("*") / stripe_size, F.sum("size") / _STRIPE_SHINGLES)
    ).alias("stripes")
    with_stripe_count = lookup(
        members,
        members.groupBy(*group_keys).agg(stripe_count),
        group_keys,
        null_safe=True,
    )
    return with_stripe_count.withColumn(
        "stripe", xxhash64(*group_keys, pmod(xxhash64("digest"), "stripes"))
    )


def _find_consensus_cores(large_components: DataFrame, threshold: float) -> DataFrame:
    """Return ``(node, core)`` for nodes close to their stripe's consensus set; ``core`` is the digest of that set.

    The consensus set holds the shingles present in most members, and random stripes of the same component agree on
    it. Two sets that together miss ``m`` of its ``c`` shingles and add ``e`` others have a similarity of at least
    ``(c - m) / (c + e)``.
    """

    def find_core(stripe: pa.Table) -> pa.Table:
        sets = RaggedArray.from_binary(stripe["shingles"].combine_chunks(), np.uint64)
        shingles, frequencies = np.unique(sets.values, return_counts=True)
        consensus = shingles[2 * frequencies > len(sets)]
        overlap = sets.holding(find_in_sorted(consensus, sets.values)[0]).sums()
        missing = len(consensus) - overlap
        extra = sets.lengths - overlap
        core_nodes = stripe["node"].filter(
            (len(consensus) - 2 * missing) / (len(consensus) + 2 * extra) >= threshold
        )
        return pa.table(
            {
                "node": core_nodes,
                "core": pa.repeat(
                    xxhash.xxh3_128_digest(consensus.tobytes()), len(core_nodes)
                ),
            }
        )

    return large_components.groupBy("stripe").applyInArrow(
        find_core, "node long, core binary"
    )


def _find_connected_cores(
    large_components: DataFrame, sets: DataFrame, threshold: float, stripe_size: int
) -> DataFrame:
    """Return ``(node, core)`` for large subgraphs connected by intra-stripe links, at linear cost.

    Each component is partitioned twice with different hashes, so the stripes of one partitioning connect those of
    the other. Small subgraphs are not used as cores, since each would create a nearly empty stripe that all others
    must be compared with; their nodes are verified individually in tiles.
    """
    second_stripe = xxhash64(
        "component", "stripes", pmod(xxhash64("digest", "stripes"), "stripes")
    )
    node_stripes = large_components.select(
        "node", explode(array("stripe", second_stripe)).alias("stripe")
    )
    links = _verified(
        node_stripes.withColumn("facing", array("stripe")).join(sets, "node"), threshold
    )
    subgraphs = connected_components(
        links.selectExpr("node as a", "partner as b")
    ).withColumnRenamed("component", "core")
    is_large = (8 * count("*") >= stripe_size) | (8 * F.sum("size") >= _STRIPE_SHINGLES)
    cores = (
        subgraphs.join(large_components.select("node", "size"), "node")
        .groupBy("core")
        .agg(is_large.alias("large"))
        .where("large")
    )
    return semi_join(subgraphs, cores, ["core"], unique=True)


def _assign_tiles(clusters: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``(node, stripe, facing)``, where ``facing`` lists the stripes to compare the node with.

    These are the stripes outside the node's own core that share a cluster with it. In a long chain of small
    clusters, each node is therefore compared with a few stripes rather than every stripe in its component.
    """
    cluster_members = lookup(
        clusters, members.select("node", "core", "stripe"), ["node"]
    )
    cluster_stripes = cluster_members.selectExpr(
        "anchor", "core as other_core", "stripe as facing"
    ).distinct()
    is_outside_core = expr("core is null or core is distinct from other_core")
    target_stripes = lookup(
        cluster_members.select("anchor", "core").distinct(),
        cluster_stripes,
        ["anchor"],
        how="inner",
        where=is_outside_core,
    )
    comparisons = lookup(
        cluster_members, target_stripes, ["anchor", "core"], how="inner", null_safe=True
    )
    return comparisons.groupBy("node", "stripe").agg(
        collect_set("facing").alias("facing")
    )


def _verified(sets: DataFrame, threshold: float) -> DataFrame:
    def verify_tile(stripe_pair: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        shingles = RaggedArray.from_binary(tile["shingles"].combine_chunks(), np.uint64)
        nodes, copies, stripe = (
            tile[name].to_numpy() for name in ("node", "copies", "stripe")
        )
        overlap = _count_shared_shingles(shingles)
        is_similar = (
            overlap / (shingles.lengths[:, None] + shingles.lengths - overlap)
            >= threshold
        )
        is_similar &= (
            nodes[:, None] != nodes
            if stripe_pair[0] == stripe_pair[1]
            else stripe[:, None] != stripe
        )
        link_counts = is_similar @ copies
        partners = nodes[
            label_connected_components(len(nodes), *np.nonzero(np.triu(is_similar)))
        ]
        return pa.table(
            {
                "node": nodes[link_counts > 0],
                "partner": partners[link_counts > 0],
                "links": link_counts[link_counts > 0],
            }
        )

    tiles = sets.withColumn("facing", explode("facing"))
    tiles = tiles.withColumns(
        {"low": least("stripe", "facing"), "high": greatest("stripe", "facing")}
    )
    return tiles.groupBy("low", "high").applyInArrow(
        verify_tile, "node long, partner long, links long"
    )


def _count_shared_shingles(sets: RaggedArray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices.

    Shingles that occur in only one set are skipped, so only off-diagonal entries are valid.
    """
    order = np.argsort(sets.values)
    _, frequencies = find_runs(sets.values[order])
    rows = sets.owners()[order[np.repeat(frequencies > 1, frequencies)]]
    frequencies = frequencies[frequencies > 1]
    offsets = np.concatenate([[0], np.cumsum(frequencies)])
    overlap = np.zeros((len(sets), len(sets)))
    for start in range(0, len(frequencies), _SHINGLES_PER_PRODUCT):
        chunk = frequencies[start : start + _SHINGLES_PER_PRODUCT]
        incidence = np.zeros((len(sets), len(chunk)), np.float32)
        incidence[
            rows[offsets[start] : offsets[start + len(chunk)]],
            np.repeat(np.arange(len(chunk)), chunk),
        ] = 1
        overlap += incidence @ incidence.T
    return overlap
