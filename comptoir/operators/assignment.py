"""Greedy one-to-one assignment of claims to offers by nearest date.

The result is equivalent to sorting all claim-offer pairs with equal keys by (days apart, offer id, claim
date, claim name) and accepting each pair whose sides are both unassigned. The pairs are never enumerated.

A group with a single claim takes its nearest offer, in the JVM. A contested group (multiple claims and at
least one offer) within the size limit is solved in one task. For a larger group, a task receives only a daily
summary and computes the flow of offers from each offer day to each claim day; Spark ranks and pairs the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
)

from comptoir.functions.times import abs_days_between
from comptoir.operators.day_flows import plan_groups, assign_groups
from comptoir.operators.frames import union_all
from comptoir.operators.lookup import semi_join, anti_join, lookup
from comptoir.operators.running import add_running_total
from comptoir.storage.scratch import materialize, materialize_observed

ROWS_PER_TASK_GROUP = 20_000


def assign_nearest(
    claims: DataFrame,
    offers: DataFrame,
    keys: Sequence[str],
    *,
    group_limit: int = ROWS_PER_TASK_GROUP,
) -> DataFrame:
    """Assign each claim ``(keys, day, name)`` at most one offer ``(keys, day, id)``, never reusing an offer.

    Claims must be distinct, offer ids unique, and all values non-null. Returns one row per claim with
    ``offer_id`` and ``offer_day``, both null if it is unmatched. ``group_limit`` only selects the
    execution strategy and never affects the result.
    """
    sides = [
        claims.select(*keys, struct("day", "name").alias("claim")),
        offers.select(*keys, struct("id", "day").alias("offer")),
    ]
    combined = materialize(union_all(sides), "assignment")
    sizes = combined.groupBy(*keys).agg(
        count("claim").alias("claims"), count("offer").alias("offers")
    )
    contested = sizes.where("claims > 1 and offers > 0").selectExpr(
        *keys, f"claims + offers > {group_limit} as large"
    )
    contested, size_flags = materialize_observed(
        contested, "groups", collect_set("large")
    )
    assignments = [
        _assign_uncontested(anti_join(combined, contested, keys, unique=True), keys)
    ]
    for is_large in size_flags:
        group_rows = semi_join(
            combined, contested.where(col("large") == is_large), keys, unique=True
        )
        assignments.append(
            _assign_by_rank(group_rows, keys)
            if is_large
            else _assign_small_groups(group_rows, keys)
        )
    return union_all(assignments).selectExpr(
        *keys, "claim.*", "offer.id as offer_id", "offer.day as offer_day"
    )


def _assign_uncontested(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute assignments for groups with a single claim or no offers."""
    claims, offers = (
        df.select(*keys, side).where(isnotnull(side)) for side in ("claim", "offer")
    )
    nearest = min_by(
        "offer", struct(abs_days_between("claim.day", "offer.day"), "offer.id")
    ).alias("offer")
    return lookup(
        claims,
        lookup(offers, claims, keys, how="inner").groupBy(*keys).agg(nearest),
        keys,
    )


def _assign_small_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute assignments for groups within the size limit. Only day numbers are sent to the Python UDF."""
    sorted_lists = (
        sort_array(collect_list(side)).alias(f"{side}s") for side in ("claim", "offer")
    )
    groups = df.groupBy(*keys).agg(*sorted_lists).where(size("claims") > 0)
    day_numbers = (
        transform(side, lambda row: unix_date(row["day"]))
        for side in ("claims", "offers")
    )
    offer_indices = arrow_udf(assign_groups, "array<int>")(*day_numbers)
    exploded = groups.select(
        "*", posexplode(offer_indices).alias("claim_place", "offer_place")
    )
    return exploded.selectExpr(
        *keys, "claims[claim_place] as claim", "get(offers, offer_place) as offer"
    )


def _assign_by_rank(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute assignments for groups of any size: allocate offers to claim days, then pair by rank within each day."""
    claims = df.where("claim is not null").withColumn(
        "claim_day", unix_date("claim.day")
    )
    offers = df.where("offer is not null").select(
        *keys, "offer", unix_date("offer.day").alias("day"), "offer.id"
    )
    offers = add_running_total(
        offers, [*keys, "day"], ["id"], lit(1), "rank"
    ).withColumn("rank", col("rank") - 1)
    offers = materialize(offers, "ranked-offers")

    in_flow = expr("rank between first_rank and last_rank")
    allocated = lookup(
        offers,
        _plan_flows(claims, offers, keys),
        [*keys, "day"],
        how="inner",
        where=in_flow,
    )
    allocated = allocated.select(
        *keys, "claim_day", "offer", F.abs(col("claim_day") - col("day")).alias("gap")
    )

    queues = union_all([claims, allocated]).withColumn("is_claim", isnotnull("claim"))
    queues = add_running_total(
        queues,
        [*keys, "claim_day", "is_claim"],
        ["gap", "offer", "claim"],
        lit(1),
        "turn",
    )
    paired = queues.groupBy(*keys, "claim_day", "turn").agg(
        *(F.max(side).alias(side) for side in ("claim", "offer"))
    )
    return paired.select(*keys, "claim", "offer")


def _plan_flows(claims: DataFrame, offers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the range of ranks allocated from each offer ``day`` to each ``claim_day``.

    Daily counts determine everything except ties between two equidistant offer days, which are broken by
    id. The planner therefore starts from each day's first and last id and requests more as needed, a few
    hundred per day.

    Requested ranks are spaced geometrically, each 10% further from the estimate, so one iteration narrows the
    first unresolved tie tenfold. It resolves within ``log10(offers) + 2`` iterations, and a claim day has at most
    one tie. Iteration count and summary size are thus bounded by the number of days times the logarithm of the
    group size. Independent ties are narrowed together, and three or four iterations are typical.
    """
    counts = claims.groupBy(*keys, "claim_day").agg(
        array("claim_day", count("*")).alias("claim_count")
    )
    known_id = array("day", "rank", "id")
    bounds = offers.groupBy(*keys, "day").agg(
        explode(array(F.min(known_id), F.max(known_id))).alias("known_id")
    )
    summary = union_all([counts.drop("claim_day"), bounds.drop("day")])
    planner = arrow_udf(
        plan_groups,
        "array<struct<day int, first_rank bigint, last_rank bigint, claim_day int>>",
    )
    while True:
        summary = materialize(summary, "day-summary")
        groups = summary.groupBy(*keys).agg(
            *(collect_list(name).alias(name) for name in ("claim_count", "known_id"))
        )
        plan = materialize(
            groups.select(*keys, inline(planner("claim_count", "known_id"))), "flows"
        )
        requested_ranks = plan.where("claim_day is null").withColumnRenamed(
            "first_rank", "rank"
        )
        if requested_ranks.isEmpty():
            return plan
        requested_offers = semi_join(
            offers, requested_ranks, [*keys, "day", "rank"], unique=True
        )
        summary = union_all(
            [summary, requested_offers.select(*keys, known_id.alias("known_id"))]
        )
