"""Parse web tracker event files, each containing a JSON array of objects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exists, when

from comptoir.functions.text import decode_utf_8
from comptoir.sources.deliveries import FileFormat, file_name_matches
from comptoir.sources.documents import flatten, with_parsed_json

_EVENTS_SCHEMA = (
    "array<struct<session_id string, contact_id string, type string, horodatage string,"
    " contexte struct<utm_source string, utm_medium string, utm_campaign string, page string>>>"
)


class WebEventFiles(FileFormat):
    """Parse files into one row per event, flattening the nested context. Keys not in the schema are ignored."""

    def claims(self) -> Column:
        return file_name_matches("evenements_web_", ".json")

    def split(self, files: DataFrame) -> DataFrame:
        parsed_df = with_parsed_json(
            files, "records", decode_utf_8("contenu", strict=True), _EVENTS_SCHEMA
        )
        is_malformed = col("records").isNull() | exists(
            "records", lambda event: event.isNull()
        )
        return parsed_df.withColumn(
            "refusal", when(is_malformed, "not a JSON array of objects")
        )

    def fields(self, records: DataFrame) -> DataFrame:
        events = flatten(records, "record").withColumnRenamed("type", "type_evenement")
        return events.withColumns(
            {
                name: col(name).try_cast("bigint")
                for name in ("session_id", "contact_id")
            }
        )


WEB_EVENT_FILES = WebEventFiles()
