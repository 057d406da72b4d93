"""Tests for physical plan properties that cannot be verified from results on small datasets."""

from datetime import datetime
from unittest import mock

import pytest
from pyspark.sql.functions import lit

from comptoir.functions.times import timestamp_ntz_literal
from comptoir.governance.policies import read_as
from comptoir.models import finance, marketing
from comptoir.models.catalog import Models
from comptoir.plans import landing, support
from comptoir.quality.checks import ACCEPTED_VALUES, find_unexpected_values
from comptoir.sources.deliveries import deduplicate_deliveries
from comptoir.storage.table import StoredTable
from comptoir.streaming import web_events
from tests.helpers import (
    collect_multiset,
    extract,
    get_final_plan,
    create_df,
    capture_write_plans,
    override_spark_conf,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def models(spark, small_extracts):
    with override_spark_conf(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.debug.maxToStringFields": "500",
        },
    ):
        yield Models.from_extracts(spark, small_extracts)


def test_report_prunes_unused_columns(models):
    assert (
        "ReadSchema: struct<cmddat:string,qtecmd:string,mttht:string,stcmd:string>"
        in get_final_plan(models.budget_variance)
    )


def test_latest_extract_and_file_name_filters_are_pushed_down(models):
    assert "EqualTo(ingested_at,2026-08-01T02:00)" in get_final_plan(models.clients)
    assert "StringStartsWith(source_file,releve_bancaire_)" in get_final_plan(
        models.stage_bank_lines
    )


def test_event_cursor_filter_is_pushed_down(models):
    raw_events_df = models.raw.read("marketing_evenements_web")
    recent_df = marketing.clean_web_events_after(
        raw_events_df, timestamp_ntz_literal(datetime(2026, 8, 1, 12))
    )
    assert "GreaterThanOrEqual(horodatage,2026-08-01)" in get_final_plan(recent_df)


def test_accepted_values_filter_is_pushed_down_before_shuffle(models):
    violations_df = find_unexpected_values(
        models, {"fact_stock_movements": ACCEPTED_VALUES["fact_stock_movements"]}
    )
    assert "PushedFilters: [Or(Not(In(type_mvt" in get_final_plan(violations_df)


def test_row_policy_filter_is_pushed_down(models, warehouse):
    published_df = warehouse.publish("orders", models.orders)
    assert "Not(EqualTo(statut,ANNULEE))" in get_final_plan(
        read_as("commercial", "fact_orders", published_df)
    )


def test_unused_lookup_join_on_distinct_keys_is_eliminated(models):
    assert "Join" not in get_final_plan(models.stage_orders.select("cmdnum", "statut"))
    assert "Join" not in get_final_plan(models.fact_sends.select("envoi_id", "statut"))


def test_files_and_documents_are_read_and_parsed_once(spark, models, small_extracts):
    for df in (
        models.attributed_invoices,
        landing.list_refused_files(spark, small_extracts),
    ):
        plan = get_final_plan(df)
        assert (
            plan.count("fichiers_recus.parquet"),
            plan.count("from_xml(StructField(Invoice,"),
        ) == (1, 1)
    assert (
        get_final_plan(support.ticket_order_match(spark, small_extracts)).count(
            "from_json("
        )
        == 1
    )


@pytest.mark.parametrize(
    ("name", "step"),
    [
        ("dim_client", "ArrowEvalPython"),
        ("fact_orders", "array_intersect"),
        ("reconcile_invoices", "Window"),
        ("campaign_performance", "from_json"),
    ],
)
def test_matching_avoids_nested_loop_joins_and_row_at_a_time_udfs(
    spark, models, name, step
):
    with override_spark_conf(
        spark, NO_BROADCAST_CONF
    ), capture_write_plans() as write_plans:
        plan = "\n".join([get_final_plan(models(name)), *write_plans])
    assert step in plan and "Join" in plan
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )


def test_loaded_and_redelivered_files_are_skipped_without_aggregating_content(
    spark, models
):
    files_df = models.raw.deliveries()
    file_names = sorted(name for (name,) in collect_multiset(files_df, "source_file"))
    loaded_df = create_df(
        spark, [(name,) for name in file_names[::2]], "source_file string"
    )
    with override_spark_conf(
        spark, NO_BROADCAST_CONF
    ), capture_write_plans() as write_plans:
        deduplicated_df = deduplicate_deliveries(files_df, loaded_df)
        assert (
            "Aggregate" not in get_final_plan(deduplicated_df)
            and "contenu" not in write_plans[0]
        )

        deduplicated_without_id_df = deduplicate_deliveries(
            files_df.drop("delivery_id"), loaded_df
        )
        plan = get_final_plan(deduplicated_without_id_df)
    assert plan.rindex("Aggregate") < plan.index("LeftAnti")
    assert collect_multiset(deduplicated_df.drop("delivery_id")) == collect_multiset(
        deduplicated_without_id_df
    )
    assert collect_multiset(deduplicated_df, "source_file") == dict.fromkeys(
        zip(file_names[1::2]), 1
    )


def test_ledger_cursor_filter_is_pushed_down_to_raw_zone_scan(models, zone):
    zone.replace("finance_ecritures", models.raw.read("finance_ecritures"))
    recent_df = finance.clean_ledger_after(zone.read("finance_ecritures"), lit(7))
    assert "GreaterThan(ecriture_id,7)" in get_final_plan(recent_df)


def test_single_day_batch_scans_only_that_day_of_stored_events(
    spark, models, warehouse
):
    def create_events(*days):
        return extract(
            spark,
            "marketing_evenements_web",
            *({"horodatage": f"2026-{day}T12:00:00"} for day in days),
        )

    web_events.append_new_events(create_events("07-31", "08-01", "08-02"), warehouse)
    with mock.patch.object(StoredTable, "append") as mock_append:
        web_events.append_new_events(create_events("08-02"), warehouse)

    new_events_df = mock_append.call_args.args[0]
    assert (
        "EqualTo(event_day,2026-08-02)"
        in new_events_df._jdf.queryExecution().executedPlan().toString()
    )
    assert not any("part=2026-07" in path for path in new_events_df.inputFiles())
    assert new_events_df.isEmpty()
