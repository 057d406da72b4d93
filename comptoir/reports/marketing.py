"""Marketing reports."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    struct,
    when,
)

from comptoir.functions.numbers import safe_divide, fraction_where
from comptoir.functions.text import UNKNOWN_STATUS
from comptoir.functions.times import as_date
from comptoir.models.cross_domain import aggregate_by_month
from comptoir.models.marketing import is_click
from comptoir.operators.frames import explode_rows, join_aggregates
from comptoir.operators.lookup import lookup

FUNNEL_STEPS = ("envoyes", "ouverts", "clics")

# A visit is attributed to a send made the same day or up to this many days earlier.
VISIT_WINDOW_DAYS = 2

# HyperLogLog sketches with 2 ** 15 registers have a standard error of about 0.6%.
_HLL_PRECISION = 15


def build_scorecard(
    performance: DataFrame, sends: DataFrame, contact_dimension: DataFrame
) -> DataFrame:
    """Compute open and click rates across all campaigns, with data quality metrics for the three sources."""
    aggregates = [
        performance.agg(
            *_sum_funnel_steps(),
            fraction_where("coherent_avec_mysql").alias("part_coherentes"),
        ),
        sends.agg(
            fraction_where(col("statut") == UNKNOWN_STATUS).alias("part_statut_inconnu")
        ),
        contact_dimension.agg(
            fraction_where("contact_doublon_probable").alias("part_contacts_doublons")
        ),
    ]
    return join_aggregates(aggregates).select(
        *FUNNEL_STEPS,
        safe_divide("ouverts", "envoyes").alias("taux_ouverture"),
        safe_divide("clics", "envoyes").alias("taux_clic"),
        safe_divide("clics", "ouverts").alias("ctor"),
        "part_coherentes",
        "part_statut_inconnu",
        "part_contacts_doublons",
    )


def build_funnel(campaign_stats: DataFrame) -> DataFrame:
    """Build each campaign's sent, opened and clicked funnel, with step and overall conversion rates."""
    previous_steps = {later: earlier for earlier, later in pairwise(FUNNEL_STEPS)}
    steps = (
        {
            "etape_no": step_number,
            "etape": name,
            "nombre": col(name),
            "taux_etape": safe_divide(name, previous_steps.get(name, lit(None))),
            "taux_global": safe_divide(name, FUNNEL_STEPS[0]),
        }
        for step_number, name in enumerate(FUNNEL_STEPS, start=1)
    )
    campaign_totals = (
        campaign_stats.dropna(subset="campagne_id")
        .groupBy("campagne_id")
        .agg(*_sum_funnel_steps())
    )
    return campaign_totals.select("campagne_id", explode_rows(*steps))


def compute_conversions(
    campaigns: DataFrame, sends: DataFrame, events: DataFrame
) -> DataFrame:
    """Count, per campaign, the clicked sends followed by a visit and those followed by a form submission.

    Events are aggregated to one row per contact, UTM campaign and candidate send date. This turns
    the range join into an equi-join and prevents frequent visitors from causing join fan-out.
    """
    join_keys = ["contact_id", "utm_campaign", "date_envoi"]
    candidate_send_dates = array(
        *(
            date_sub(as_date("horodatage"), days)
            for days in range(VISIT_WINDOW_DAYS + 1)
        )
    )
    visits = (
        events.where("contact_id is not null and utm_campaign is not null")
        .withColumn("date_envoi", explode(candidate_send_dates))
        .groupBy(*join_keys)
        .agg(F.max(col("type_evenement").eqNullSafe("form_submit")).alias("submitted"))
    )

    # Only clicked sends keep their contact and date; a campaign's other sends are aggregated into one row.
    click_details = (
        when(is_click(), col(name)).alias(name) for name in ("contact_id", "date_envoi")
    )
    send_counts = sends.groupBy(
        "campagne_id", is_click().alias("clicked"), *click_details
    ).agg(count("*").alias("sends"))
    sends_with_utm = lookup(
        send_counts,
        campaigns.select("campagne_id", "utm_campaign"),
        ["campagne_id"],
        how="inner",
    )

    step_conditions = {
        "nb_envois": lit(True),
        "nb_clics": col("clicked"),
        "nb_visites": isnotnull("submitted"),
        "nb_conversions": col("submitted"),
    }
    step_totals = (
        F.sum(when(condition, col("sends"))).alias(name)
        for name, condition in step_conditions.items()
    )
    counts = (
        lookup(sends_with_utm, visits, join_keys)
        .groupBy("campagne_id")
        .agg(*step_totals)
    )
    return (
        campaigns.select("campagne_id")
        .join(counts, "campagne_id", "left")
        .fillna(0, list(step_conditions))
    )


def aggregate_sessions(events: DataFrame) -> DataFrame:
    """Aggregate deduplicated events per session: start and end times, landing page and form submission flag.

    Only aggregate functions are used, so skewed sessions, such as a crawler's, are reduced map-side.
    """
    first_event = F.min(
        when(
            isnotnull("horodatage"),
            struct("horodatage", "page", "utm_source_normalise"),
        )
    )
    return (
        events.where(isnotnull("session_id"))
        .groupBy("session_id")
        .agg(
            F.min("contact_id").alias("contact_id"),
            F.min("horodatage").alias("debut"),
            F.max("horodatage").alias("fin"),
            count("*").alias("nb_evenements"),
            first_event["page"].alias("page_entree"),
            first_event["utm_source_normalise"].alias("utm_source_normalise"),
            (count_if(col("type_evenement") == "form_submit") > 0).alias(
                "formulaire_envoye"
            ),
        )
    )


def estimate_web_reach(events: DataFrame) -> DataFrame:
    """Count events and estimate distinct sessions and contacts per month and traffic source.

    Each task shuffles one HyperLogLog sketch per group instead of raw identifiers, and retried events
    do not inflate the estimates.
    """

    def estimate_distinct(column: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(column, _HLL_PRECISION))

    return aggregate_by_month(
        events,
        "horodatage",
        count("*").alias("nb_evenements"),
        estimate_distinct("session_id").alias("nb_sessions"),
        estimate_distinct("contact_id").alias("nb_contacts"),
        also=["utm_source_normalise"],
    )


def _sum_funnel_steps() -> list[Column]:
    return [F.sum(step).alias(step) for step in FUNNEL_STEPS]
