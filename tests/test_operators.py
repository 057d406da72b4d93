"""Compare the distributed operators with brute-force references on random data with hot keys, ties and nulls."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate, combinations, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id

from comptoir.models.catalog import Models
from comptoir.operators import similarity
from comptoir.operators.assignment import assign_nearest
from comptoir.operators.components import connected_components
from comptoir.operators.day_flows import plan_groups
from comptoir.operators.duplicates import flag_duplicates, keep_first, keep_last
from comptoir.operators.lookup import flag_key_exists, anti_join
from comptoir.operators.nearest import join_nearest_by_date
from comptoir.operators.regression import safe_corr, fit_least_squares
from comptoir.operators.running import add_running_total
from tests import brute_force
from tests.helpers import (
    collect_multiset,
    collect_by_key,
    get_final_plan,
    create_df,
    override_spark_conf,
)

# Disable broadcast joins and partition coalescing so that small inputs execute like large ones.
FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def day(offset):
    return None if offset is None else date(2026, 1, 1) + timedelta(offset)


def generate_name_keys(rng, count):
    """Generate name keys from a small syllable set to produce many ties and near matches, plus edge cases."""
    syllables = ["BA", "RO", "SARL", "A", "TEX", "12", "OUTIL", "K"]
    keys = ["".join(rng.choices(syllables, k=rng.randint(1, 6))) for _ in range(count)]
    long_key = "".join(random.Random(0).choices("ABCDEFGHIJ", k=900))
    prefix_keys = [long_key[: rng.randrange(1, 130)] for _ in range(count // 5)]
    return [*keys, "", None, "A" * 40, long_key + keys[0], *prefix_keys]


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(similarity, "KEYS_PER_BLOCK_SIDE", 10)


@pytest.mark.parametrize("threshold", [0.2, 1 / 3, 0.5, 0.7, 1.0])
def test_find_similar_pairs_matches_brute_force(spark, small_blocks, threshold):
    rng = random.Random(threshold)
    left = generate_name_keys(rng, 200)
    right = generate_name_keys(rng, 150)
    dfs = (
        create_df(spark, [(key,) for key in keys], "key string")
        for keys in (left, right)
    )
    scored_pairs = {
        (a, b, brute_force.trigram_similarity(a, b)) for a in left for b in right
    }
    assert collect_multiset(similarity.find_similar_pairs(*dfs, threshold)) == Counter(
        pair for pair in scored_pairs if pair[2] >= threshold
    )


@pytest.mark.parametrize(
    ("threshold", "candidate_count"), [(0.0, 300), (0.0, 6), (0.5, 100)]
)
def test_find_most_similar_picks_highest_score_then_lowest_value(
    spark, small_blocks, threshold, candidate_count
):
    rng = random.Random(candidate_count)
    keys = [*generate_name_keys(rng, 300), "ZZZ", "BZZZZZZZZZYXWVUT", "ZYXWVUTSARL"]
    candidates = [
        (key, rng.randrange(10**6)) for key in generate_name_keys(rng, candidate_count)
    ]
    best_matches = {
        key: min(
            (-brute_force.trigram_similarity(key, other), value)
            for other, value in candidates
        )
        for key in keys
    }

    with override_spark_conf(spark, FORCE_SHUFFLE_CONF):
        queries_df = create_df(spark, [(key,) for key in keys], "key string")
        actual = similarity.find_most_similar(
            queries_df, create_df(spark, candidates, "key string, value int"), threshold
        )
        actual = collect_by_key(actual, "key", "score", "value")

    assert actual == {
        key: (-neg_score, value)
        for key, (neg_score, value) in best_matches.items()
        if neg_score < 0 and -neg_score >= threshold
    }


@pytest.mark.parametrize("threshold", [0.5, 0.7])
def test_similarity_edges_match_all_pairs_components_within_each_scope(
    spark, small_blocks, threshold
):
    rng = random.Random(3)
    names = {
        (rng.choice(["big", "big", "Big", "", None]), key)
        for key in generate_name_keys(rng, 900)
    }
    rows = [(*name, node_id) for node_id, name in enumerate(sorted(names, key=repr))]
    same_scope_pairs = ((a, b) for a, b in combinations(rows, 2) if a[0] == b[0])
    similar_pairs = {
        (a[2], b[2])
        for a, b in same_scope_pairs
        if brute_force.trigram_similarity(a[1], b[1]) >= threshold
    }

    names_df = create_df(spark, rows, "town string, key string, value int")
    edges = set(
        collect_multiset(
            similarity.build_similarity_edges(names_df, ["town"], threshold)
        )
    )

    assert edges <= similar_pairs
    assert brute_force.find_connected_components(
        edges
    ) == brute_force.find_connected_components(similar_pairs)


def test_candidate_pair_count_scales_roughly_linearly(spark, data_root):
    def count_candidate_pairs(scale):
        models = Models.from_extracts(spark, str(data_root / scale))
        names_df = models.stage_discounts.where("remise_valide").selectExpr(
            "client_nom_normalise as key", "key as value"
        )
        return similarity.score_candidate_pairs(
            models.clients.selectExpr("clinom_normalise as key"), names_df, 0.5
        ).count()

    assert 0 < count_candidate_pairs("sf0.1") <= 20 * count_candidate_pairs("sf0.01")


def test_large_near_duplicate_cluster_is_connected_without_emitting_all_pairs(spark):
    near_duplicates_df = spark.range(1500).selectExpr(
        "0 as town", "concat('BREZACOUTILLAGESARL', id) as key", "id as value"
    )
    edges = set(
        collect_multiset(
            similarity.build_similarity_edges(near_duplicates_df, ["town"], 0.5)
        )
    )
    assert brute_force.find_connected_components(edges) == {frozenset(range(1500))}
    assert len(edges) < 20 * 1500


def test_connected_components_on_chains_stars_and_random_graphs(spark):
    rng = random.Random(4)
    edges = [
        *pairwise(range(300)),
        *((1000, leaf) for leaf in range(1001, 1300)),
        (-5, -5),
        (-1, -2),
        (-2, -1),
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)
    ]
    labels_df = connected_components(create_df(spark, edges, "a bigint, b bigint"))
    nodes_by_label = defaultdict(set)
    for node, label in collect_by_key(labels_df, "node", "component").items():
        nodes_by_label[label].add(node)
    assert set(
        map(frozenset, nodes_by_label.values())
    ) == brute_force.find_connected_components(edges)
    assert all(label in nodes for label, nodes in nodes_by_label.items())


def test_connected_components_is_empty_without_edges(spark):
    assert connected_components(create_df(spark, [], "a bigint, b bigint")).isEmpty()


def test_join_nearest_by_date_breaks_ties_by_id_and_ranks_null_date_diffs_last(spark):
    rng = random.Random(5)

    def generate_rows(count):
        keys = [None, *[0] * 30, *range(60)]
        days = [None] * 5 + list(range(25))
        return [
            (row_id, rng.choice(keys), day(rng.choice(days)))
            for row_id in rng.sample(range(999), count)
        ]

    def find_nearest(key, target_date):
        matches = [
            (
                (
                    abs(target_date - candidate_date).days
                    if target_date and candidate_date
                    else 999
                ),
                candidate_id,
                candidate_date,
            )
            for candidate_id, candidate_key, candidate_date in candidates
            if key is not None and candidate_key == key
        ]
        return min(matches)[1:] if matches else (None, None)

    rows = generate_rows(600)
    candidates = generate_rows(150)
    result_df = join_nearest_by_date(
        create_df(spark, rows, "row int, k int, asked date"),
        create_df(spark, candidates, "entry int, k int, posted date"),
        ["k"],
        date="asked",
        candidate_date="posted",
        candidate_id="entry",
    )
    assert collect_by_key(result_df, "row", "entry", "posted") == {
        row_id: find_nearest(key, target_date) for row_id, key, target_date in rows
    }


@pytest.mark.parametrize("group_limit", [10_000, 12, 0])
def test_in_task_and_rank_based_assignment_match_brute_force(spark, group_limit):
    rng = random.Random(6)
    ids = iter(rng.sample(range(10**6), 5000))
    claims, offers = [], []
    for group in range(120):
        days = range(rng.choice([1, 4, 9]))
        claims += [
            (group, day(rng.choice(days)), f"n{i}")
            for i in range(rng.choice([0, 1, 3, 8, 25]))
        ]
        offers += [
            (group, day(rng.choice(days)), next(ids))
            for _ in range(rng.choice([0, 1, 3, 8, 25]))
        ]

    result_df = assign_nearest(
        create_df(spark, claims, "k int, day date, name string"),
        create_df(spark, offers, "k int, day date, id bigint"),
        ["k"],
        group_limit=group_limit,
    )

    expected = brute_force.assign(claims, offers)
    assert collect_multiset(result_df, "k", "day", "name", "offer_id") == Counter(
        (*claim, offer) for claim, offer in expected.items()
    )


@pytest.mark.parametrize("group_limit", [10_000, 0])
def test_large_group_assignment_matches_brute_force_across_date_distributions(
    spark, group_limit
):
    rng = random.Random(9)
    date_distributions = {
        "same days": (range(30), range(30)),
        "posted at month end": (range(90), [29, 59, 89]),
        "alternating days": (range(0, 20, 2), range(1, 20, 2)),
        "one day between two": ([5], [4, 6]),
        "far apart": (range(40), range(300, 340)),
    }
    ids = iter(2**62 + offset for offset in rng.sample(range(10**5), 5000))
    claims, offers = [], []
    for name, (claim_days, offer_days) in date_distributions.items():
        claims += [
            (name, day(rng.choice(claim_days)), f"é{number}") for number in range(400)
        ]
        offers += [
            (name, day(rng.choice(offer_days)), next(ids))
            for _ in range(rng.choice([400, 700]))
        ]

    result_df = assign_nearest(
        create_df(spark, claims, "k string, day date, name string"),
        create_df(spark, offers, "k string, day date, id bigint"),
        ["k"],
        group_limit=group_limit,
    )

    expected = brute_force.assign(claims, offers)
    assert collect_multiset(result_df, "k", "day", "name", "offer_id") == Counter(
        (*claim, offer) for claim, offer in expected.items()
    )


def test_uncontested_claims_are_assigned_without_python_udfs(spark):
    claims_df = create_df(
        spark,
        [(1, day(5), "a"), (2, day(5), "a"), (2, day(6), "b")],
        "k int, day date, name string",
    )
    offers_df = create_df(
        spark,
        [(1, day(7), 8), (1, day(3), 9), (1, day(0), 1)],
        "k int, day date, id bigint",
    )
    result_df = assign_nearest(claims_df, offers_df, ["k"], group_limit=0)
    assert collect_multiset(result_df, "k", "offer_id") == {(1, 8): 1, (2, None): 2}
    assert "Python" not in get_final_plan(result_df)


@pytest.mark.parametrize(
    ("claim_days", "per_day"), [(1, 10**3), (1, 10**9), (6, 10**9)]
)
def test_large_group_planning_takes_logarithmic_passes_per_claim_day(
    claim_days, per_day
):
    def sample_offer(offer_day, rank):
        """Return [day, rank, id], with highly non-uniform IDs as a worst case for interpolation."""
        skewed_offset = int(2**52 * (rank / per_day) ** (9 if offer_day % 4 else 0.2))
        return [offer_day, rank, (skewed_offset + rank) * 16 + offer_day]

    claims = pa.array([[[2 * i + 1, per_day] for i in range(claim_days)]])
    samples = [
        sample_offer(2 * i, rank)
        for i in range(claim_days + 1)
        for rank in (0, per_day - 1)
    ]
    passes = 1
    while pending_lookups := [
        flow
        for flow in plan_groups(claims, pa.array([samples]))[0].as_py()
        if flow["claim_day"] is None
    ]:
        samples += [
            sample_offer(flow["day"], flow["first_rank"]) for flow in pending_lookups
        ]
        passes += 1
    assert 1 < passes <= 1 + claim_days * (math.log10(per_day) + 2)


def test_running_total_accumulates_hot_key_across_partitions(spark):
    rng = random.Random(7)
    rows = [
        (
            rng.choice(["hot"] * 6 + [None, None, "a", "z"]),
            rng.randrange(9),
            n,
            rng.randint(-9, 9),
        )
        for n in range(3000)
    ]
    expected = {}
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1:])), key=lambda row: row[0]
    ):
        _, _, ids, values = zip(*group, strict=True)
        expected.update(zip(ids, accumulate(values), strict=True))

    with override_spark_conf(spark, FORCE_SHUFFLE_CONF):
        totals_df = add_running_total(
            create_df(spark, rows, "k string, at int, id int, v int"),
            ["k"],
            ["at", "id"],
            col("v"),
            "total",
        )
        assert collect_by_key(totals_df, "id", "total") == expected
        assert (
            len(
                collect_multiset(
                    totals_df.withColumn("task", spark_partition_id()).where(
                        "k = 'hot'"
                    ),
                    "task",
                )
            )
            > 1
        )


def test_flag_key_exists_uses_skew_join_when_lookup_table_cannot_be_broadcast(spark):
    skew_conf = {
        **FORCE_SHUFFLE_CONF,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "64",
    }
    facts_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) as k", "uuid() as payload"
    )
    with override_spark_conf(spark, skew_conf):
        assert "skew=true" in get_final_plan(
            flag_key_exists(
                facts_df, spark.range(1000).selectExpr("id % 500 as k"), ["k"], "known"
            )
        )


def test_null_keys_match_in_deduplication_but_not_in_key_lookup(spark):
    df = create_df(
        spark,
        [(1, None), (2, None), (3, ""), (4, "a"), (5, "a"), (6, "A")],
        "id int, k string",
    )
    lookup_df = create_df(spark, [("a",), ("a",), (None,)], "k string")
    assert collect_multiset(
        flag_duplicates(df, ["k"], "twin").where("twin"), "id"
    ) == Counter([(1,), (2,), (4,), (5,)])
    assert collect_by_key(
        flag_key_exists(df, lookup_df, ["k"], "known"), "id", "known"
    ) == {n: n in (4, 5) for n in range(1, 7)}
    assert collect_multiset(
        anti_join(df, lookup_df, ["k"], null_safe=True), "id"
    ) == Counter([(3,), (6,)])
    assert collect_by_key(keep_first(df, ["k"], ["id"]), "k", "id") == {
        None: 1,
        "": 3,
        "a": 4,
        "A": 6,
    }
    assert collect_by_key(keep_last(df, ["k"], ["id"]), "k", "id") == {
        None: 2,
        "": 3,
        "a": 5,
        "A": 6,
    }


def test_least_squares_finds_best_fit_with_collinear_features(spark):
    rng = np.random.default_rng(8)
    x, z = rng.normal(size=(2, 50))
    data = np.column_stack(
        [x, 3 * x + 1, np.full(50, 2.0), z, 5 + 2 * x - z + rng.normal(size=50)]
    )
    df = create_df(
        spark, data.tolist(), "x double, twin double, flat double, z double, y double"
    )

    fit = fit_least_squares(df, "y", ["x", "twin", "flat", "z"]).first()

    design_matrix = np.column_stack([np.ones(50), data[:, :4]])
    assert design_matrix @ fit[:5] == pytest.approx(
        design_matrix @ np.linalg.lstsq(design_matrix, data[:, 4])[0]
    )
    assert tuple(fit_least_squares(df, "flat", ["x"]).first()) == (2.0, 0.0, None)


def test_correlation_is_null_for_constant_column_or_single_pair(spark):
    rows = [
        ("line", 1, 2),
        ("line", 2, 4),
        ("line", 9, None),
        ("flat", 1, 5),
        ("flat", 2, 5),
        ("flat", None, 6),
        ("one", 1, 1),
    ]
    grouped = create_df(spark, rows, "k string, x int, y int").groupBy("k")
    actual = collect_by_key(
        grouped.agg(safe_corr(col("x"), col("y")).alias("r")), "k", "r"
    )
    assert actual == {"line": pytest.approx(1.0), "flat": None, "one": None}
