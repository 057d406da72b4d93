"""Reader for the mailing service's campaign statistics, delivered as paginated pulls per account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    regexp_extract,
    struct,
    to_json,
    when,
)

from comptoir.functions.numbers import RATE_TYPE
from comptoir.functions.text import decode_utf_8
from comptoir.operators.duplicates import keep_first, keep_last
from comptoir.operators.frames import explode_rows
from comptoir.operators.lookup import lookup
from comptoir.sources.deliveries import FileFormat, file_name_matches
from comptoir.sources.documents import with_parsed_json

_FILE_NAME_PATTERN = r"\Astats_(.+)_([^_]+)_0*([1-9][0-9]{0,17})\.json\z"
_PULL_KEYS = ["account", "pull"]

# Field names and types of a single campaign result.
_RESULT_FIELD_TYPES = {
    "campagne_id": "bigint",
    "nom": "string",
    "envoyes": "bigint",
    "ouverts": "bigint",
    "clics": "bigint",
    "desabonnements": "bigint",
    "taux_ouverture": RATE_TYPE,
    "taux_clic": RATE_TYPE,
}
_RESULTS_SCHEMA = (
    f"array<struct<{', '.join(f'{key} string' for key in _RESULT_FIELD_TYPES)}>>"
)
_PAGE_SCHEMA = f"struct<a_page_suivante variant, resultats {_RESULTS_SCHEMA.replace(' string', ' variant')}>"

PAGE_COLUMNS = f"account string, pull string, page bigint, is_last boolean, resultats {_RESULTS_SCHEMA}"


class StatPageFiles(FileFormat):
    """Parses each page into one row. Pages with invalid JSON are rejected and therefore treated as missing."""

    def claims(self) -> Column:
        return file_name_matches("stats_", ".json") & col("source_file").rlike(
            _FILE_NAME_PATTERN
        )

    def split(self, files: DataFrame) -> DataFrame:
        parsed = with_parsed_json(
            files, "answer", decode_utf_8("contenu", strict=True), _PAGE_SCHEMA
        )
        has_next = to_json("answer.a_page_suivante").eqNullSafe("true")
        page = struct(
            (~has_next).alias("is_last"),
            col("answer.resultats").cast(_RESULTS_SCHEMA).alias("resultats"),
        )
        return parsed.withColumns(
            {
                "records": array(page),
                "refusal": when(isnull("answer"), "not valid JSON"),
            }
        )

    def fields(self, records: DataFrame) -> DataFrame:
        account, pull, page = (
            regexp_extract("source_file", _FILE_NAME_PATTERN, group)
            for group in (1, 2, 3)
        )
        file_name_columns = {
            "account": account,
            "pull": pull,
            "page": page.try_cast("bigint"),
        }
        return records.withColumns(file_name_columns).select("*", "record.*")


STAT_PAGES = StatPageFiles()


def get_current_statistics(pages: DataFrame) -> DataFrame:
    """Return the results of each account's latest complete, non-empty pull, as ordered by ``pull``.

    A pull is complete when it has every page from 1 to the first one that reports no next page;
    later pages are ignored. ``pages`` is scanned twice, so pass a materialized DataFrame.
    """
    latest_pulls = keep_last(_find_complete_pulls(pages), ["account"], ["pull"])
    current_pages = lookup(
        pages,
        latest_pulls,
        _PULL_KEYS,
        how="inner",
        where=col("page") <= col("last_page"),
    )
    results = keep_first(
        current_pages, [*_PULL_KEYS, "page"], ["ingested_at", "source_file"]
    ).select("*", inline("resultats"))
    typed_columns = (
        col(key).try_cast(data_type).alias(key)
        for key, data_type in _RESULT_FIELD_TYPES.items()
    )
    return results.select(*_PULL_KEYS, *typed_columns, "source_file", "ingested_at")


def _find_complete_pulls(pages: DataFrame) -> DataFrame:
    """Return the pulls with no missing pages and at least one result up to their ``last_page``."""
    # Emit a placeholder for each page's predecessor, so every gap shows up as a row with a null is_last.
    page_and_predecessor = explode_rows(
        {
            "page": col("page"),
            "is_last": col("is_last"),
            "results": array_size("resultats"),
        },
        {"page": greatest(col("page") - 1, lit(1)), "is_last": None, "results": None},
    )
    aggregations = F.max("is_last").alias("is_last"), F.max("results").alias("results")
    expected_pages = (
        pages.select(*_PULL_KEYS, page_and_predecessor)
        .groupBy(*_PULL_KEYS, "page")
        .agg(*aggregations)
    )

    def first_page_where(condition: str) -> Column:
        return F.min(when(expr(condition), col("page")))

    pulls = expected_pages.groupBy(*_PULL_KEYS).agg(
        first_page_where("is_last").alias("last_page"),
        first_page_where("is_last is null").alias("gap"),
        first_page_where("results > 0").alias("first_result"),
    )
    return pulls.where(
        "(gap is null or gap > last_page) and first_result <= last_page"
    ).select(*_PULL_KEYS, "last_page")
