"""Catalog of all models, accessible by name and wired to their dependencies."""

from __future__ import annotations

from collections import defaultdict
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from comptoir.models import (
    cross_domain,
    finance,
    marketing,
    parties,
    sales,
    stock,
    support,
)
from comptoir.quality.flags import summarise_flags
from comptoir.session import run_concurrently
from comptoir.sources.systems import RawData, SourceSystems
from comptoir.storage.scratch import materialize


class _locked_cached_property(cached_property):
    """A thread-safe cached property: concurrent callers block on a lock so the value is computed only once."""

    def __get__(self, instance: Models | None, owner: type | None = None):
        if instance is None:
            return self
        with instance.locks[self.attrname]:
            return super().__get__(instance, owner)


class Models:
    """Cleaned tables and marts derived from raw data, each defined lazily on first access and then reused.

    Assigning to a model overrides it for all models defined afterwards. A build does this for each
    table it has written, to avoid recomputation. Call the instance to look up a model by name.
    """

    def __init__(self, raw: RawData) -> None:
        self.raw = raw
        self.locks: dict[str, Lock] = defaultdict(Lock)
        self._prepared: set[str] = set()

    @classmethod
    def from_extracts(cls, spark: SparkSession, extracts_dir: str) -> Models:
        return cls(SourceSystems(spark, extracts_dir))

    def __call__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def prepared(self, *names: str) -> Models:
        """Initialise the named models concurrently, since defining a matching model eagerly runs its first pass."""
        self._prepared.update(names)
        run_concurrently(self.raw.spark, {name: partial(self, name) for name in names})
        return self

    # Sales

    @_locked_cached_property
    def clients(self) -> DataFrame:
        return sales.clean_clients(self.raw.full_extracts("ventes_clients"))

    @_locked_cached_property
    def orders(self) -> DataFrame:
        return sales.clean_orders(self.raw.read("ventes_commandes"))

    @_locked_cached_property
    def booked_orders(self) -> DataFrame:
        """Orders that feed the monthly marts: all by default or, during a build, those in the stored fact table."""
        return self.orders

    @_locked_cached_property
    def stage_clients(self) -> DataFrame:
        return sales.flag_duplicate_clients(self.clients)

    @_locked_cached_property
    def stage_orders(self) -> DataFrame:
        return sales.flag_unknown_clients(self.orders, self.clients)

    @_locked_cached_property
    def stage_discounts(self) -> DataFrame:
        return materialize(
            sales.deduplicate_discounts(self.raw.read("ventes_remises")), "discounts"
        )

    @_locked_cached_property
    def dim_client(self) -> DataFrame:
        return sales.build_client_dimension(self.clients, self.stage_discounts)

    @_locked_cached_property
    def client_rates(self) -> DataFrame:
        """Client discount rates: ``dim_client`` if already requested, else materialized for join size statistics."""
        if "dim_client" in self._prepared:
            return self.dim_client
        return materialize(
            sales.client_rates(self.clients, self.stage_discounts), "client-rates"
        )

    @_locked_cached_property
    def fact_orders(self) -> DataFrame:
        return sales.build_order_fact(self.orders, self.client_rates)

    # Finance

    @_locked_cached_property
    def dim_supplier(self) -> DataFrame:
        return finance.build_supplier_dimension(self.raw.read("finance_fournisseurs"))

    @_locked_cached_property
    def ledger_entries(self) -> DataFrame:
        return finance.clean_ledger(self.raw.read("finance_ecritures"))

    @_locked_cached_property
    def fact_ledger_entries(self) -> DataFrame:
        return finance.build_ledger_fact(self.ledger_entries, self.dim_supplier)

    @_locked_cached_property
    def stage_bank_lines(self) -> DataFrame:
        return finance.clean_bank_lines(self.raw.read("finance_releve_bancaire"))

    @_locked_cached_property
    def stage_received_invoices(self) -> DataFrame:
        return finance.clean_invoices(self.raw.read("finance_factures_recues"))

    @_locked_cached_property
    def attributed_invoices(self) -> DataFrame:
        return finance.match_invoices_to_suppliers(
            self.stage_received_invoices, self.dim_supplier
        )

    @_locked_cached_property
    def reconcile_invoices(self) -> DataFrame:
        return finance.reconcile(self.attributed_invoices, self.ledger_entries)

    @_locked_cached_property
    def reconcile_bank_payments(self) -> DataFrame:
        return finance.reconcile_payments(
            self.stage_bank_lines, self.dim_supplier, self.ledger_entries
        )

    # Marketing

    @_locked_cached_property
    def contacts(self) -> DataFrame:
        return marketing.clean_contacts(self.raw.full_extracts("marketing_contacts"))

    @_locked_cached_property
    def campaigns(self) -> DataFrame:
        return marketing.clean_campaigns(self.raw.read("marketing_campagnes"))

    @_locked_cached_property
    def sends(self) -> DataFrame:
        return marketing.clean_sends(self.raw.read("marketing_envois"))

    @_locked_cached_property
    def web_events(self) -> DataFrame:
        return marketing.clean_web_events(self.raw.read("marketing_evenements_web"))

    @_locked_cached_property
    def campaign_statistics(self) -> DataFrame:
        return self.raw.read("marketing_stats_saas")

    @_locked_cached_property
    def dim_contact(self) -> DataFrame:
        return marketing.build_contact_dimension(self.contacts)

    @_locked_cached_property
    def fact_sends(self) -> DataFrame:
        return marketing.build_send_fact(self.sends, self.contacts, self.campaigns)

    @_locked_cached_property
    def fact_web_events(self) -> DataFrame:
        return marketing.build_web_event_fact(self.web_events, self.contacts)

    @_locked_cached_property
    def campaign_performance(self) -> DataFrame:
        return marketing.campaign_performance(self.campaign_statistics, self.sends)

    # Support and stock

    @_locked_cached_property
    def fact_tickets(self) -> DataFrame:
        return support.build_ticket_fact(self.raw.read("support_tickets"))

    @_locked_cached_property
    def dim_stock_articles(self) -> DataFrame:
        return stock.build_article_dimension(self.raw.read("stock_articles"))

    @_locked_cached_property
    def fact_stock_movements(self) -> DataFrame:
        return stock.build_movement_fact(self.raw.read("stock_mouvements"))

    # Cross-domain

    @_locked_cached_property
    def parties(self) -> DataFrame:
        billing_profiles = self.raw.read("ventes_fiches")
        declarations = self.raw.read("marketing_declarations")
        return parties.resolve_party_members(
            self.clients,
            billing_profiles,
            self.dim_supplier,
            self.contacts,
            declarations,
        )

    @_locked_cached_property
    def dim_date(self) -> DataFrame:
        return cross_domain.calendar(self.raw.spark)

    @_locked_cached_property
    def sales_budget(self) -> DataFrame:
        return cross_domain.sales_budget(self.raw.spark)

    @_locked_cached_property
    def budget_variance(self) -> DataFrame:
        return cross_domain.budget_variance(self.booked_orders, self.sales_budget)

    @_locked_cached_property
    def monthly_synthesis(self) -> DataFrame:
        return cross_domain.monthly_synthesis(
            self.sends, self.booked_orders, self.ledger_entries
        )

    @_locked_cached_property
    def quality_synthesis(self) -> DataFrame:
        return summarise_flags(self)
