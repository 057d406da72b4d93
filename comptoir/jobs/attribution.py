"""Last-click attribution of revenue to campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from comptoir.models import parties
from comptoir.models.catalog import Models
from comptoir.sources.systems import RawData
from comptoir.storage.warehouse import Warehouse

ATTRIBUTED_ORDERS_TABLE = "attribution/orders"
CAMPAIGN_REVENUE_TABLE = "attribution/campaigns"


def attribute_revenue(raw_data: RawData, warehouse: Warehouse) -> DataFrame:
    """Overwrite and return the attributed orders; also overwrite campaign revenue, which identifies no contacts."""
    models = Models(raw_data)
    attributed_df = warehouse.publish(
        ATTRIBUTED_ORDERS_TABLE,
        parties.attribute_orders_to_last_click(
            models.orders, models.sends, models.parties
        ),
    )
    warehouse.publish(
        CAMPAIGN_REVENUE_TABLE, parties.aggregate_campaign_revenue(attributed_df)
    )
    return attributed_df
