"""Export of the follow-up audience segment to the mailing service's outbox."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, explode, lit, pmod, sort_array, xxhash64

from comptoir.models.marketing import get_engaged_contacts
from comptoir.storage.scratch import materialize_counted
from comptoir.storage.table import StoredTable

SEGMENT_NAME = "contacts_engages_non_desabonnes"
CONTACTS_PER_DOCUMENT = 50_000


class IncompleteExport(RuntimeError):
    """Raised when the written payload's contact count does not match the segment size."""


def export_segment(
    sends: DataFrame, outbox: str, *, contacts_per_document: int = CONTACTS_PER_DOCUMENT
) -> DataFrame:
    """Write engaged contacts as JSON documents ``{"nom": ..., "contacts": [...]}`` and return the exported contacts.

    A large audience is hash-partitioned into documents of about ``contacts_per_document`` contacts, so
    no single task has to hold the full list. The payload replaces the previous export only after it
    has been read back and its contact count validated.
    """
    segment, segment_size = materialize_counted(get_engaged_contacts(sends), "segment")
    if segment_size:
        bucket = pmod(
            xxhash64("contact_id"), lit(math.ceil(segment_size / contacts_per_document))
        )
        groups = segment.groupBy(bucket)
    else:
        groups = segment.groupBy()
    payload = groups.agg(sort_array(collect_list("contact_id")).alias("contacts"))

    table = StoredTable(
        sends.sparkSession, f"{outbox.rstrip('/')}/{SEGMENT_NAME}", file_format="json"
    )
    draft = table.write_draft(
        payload.select(lit(SEGMENT_NAME).alias("nom"), "contacts")
    )
    exported_df = table.read_draft(draft).select(
        explode("contacts").alias("contact_id"), "nom"
    )
    exported_count = exported_df.count()
    if exported_count != segment_size:
        raise IncompleteExport(
            f"the payload holds {exported_count} contacts, the segment {segment_size}"
        )
    table.publish(draft, keep=[])
    return exported_df.withColumn("taille_segment", lit(exported_count).cast("bigint"))
