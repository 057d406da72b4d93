"""Value-level tests for cleaning and type conversion rules. Malformed values are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from comptoir.functions import numbers, text, times
from comptoir.models.marketing import SEND_STATUSES
from comptoir.models.sales import ORDER_STATUSES
from tests.helpers import collect_by_key, create_df

TEXT_RULES = {
    "name key": (
        text.normalize_name,
        {
            "Brézac & Cie": "BRZACCIE",
            " a-1 ": "A1",
            "éè!": "",
            "straße": "STRAE",
            None: None,
        },
    ),
    "code": (text.trim_upper, {" cl1 ": "CL1", "\tcl1": "\tCL1", "": "", None: None}),
    "white space": (text.strip_whitespace, {" \t a b\xa0 ": "a b", "   ": ""}),
    "accents": (text.fold_accents, {"Lefèvre À Noël": "Lefevre A Noel"}),
    "header": (
        text.normalize_column_name,
        {
            "Remise (%)": "remise",
            "Valable jusqu'au": "valable_jusqu_au",
            "\ufeffA b": "a_b",
        },
    ),
    "company number": (
        text.normalize_siren,
        {"200 524\t117\n": "200524117", "12A45": "12A45", " ": None, None: None},
    ),
    "order status": (
        lambda value: text.normalize_status(value, ORDER_STATUSES),
        {
            "Val": "VALIDEE",
            " livré": "LIVREE",
            "ANN ": "ANNULEE",
            "INVALIDE": "INCONNU",
            "": "INCONNU",
            None: "INCONNU",
        },
    ),
    "send status": (
        lambda value: text.normalize_status(value, SEND_STATUSES),
        {
            "Sent ": "ENVOYE",
            "sentry": "INCONNU",
            "envoyé": "INCONNU",
            "opened": "OUVERT",
            "Unsub": "DESABONNE",
        },
    ),
    "cents": (
        numbers.cents_to_euros,
        {
            "000000156088": Decimal("1560.88"),
            "-0001": Decimal("-0.01"),
            "1" * 13: None,
            "12}": None,
            " 12": None,
            "+1": None,
        },
    ),
    "plain amount": (
        numbers.parse_plain_amount,
        {
            "-12.5": Decimal("-12.50"),
            "9" * 16: Decimal("9" * 16),
            "12,5": None,
            "1.234": None,
            "12.": None,
            "1\n": None,
        },
    ),
    "French amount": (
        numbers.parse_french_amount,
        {
            "-1 234,56": Decimal("-1234.56"),
            " 7 ": Decimal(7),
            "1.204,50": None,
            "1\xa0234,56": None,
            "1e3": None,
            "": None,
        },
    ),
    "compact date": (
        times.parse_compact_date,
        {
            "20260315": date(2026, 3, 15),
            "25032026": date(2026, 3, 25),
            "20122026": date(2026, 12, 20),
            "20260230": None,
            "20190315": None,
            "01010000": None,
            "2026-3-5": None,
            "20260315\n": None,
        },
    ),
    "day first": (
        times.is_day_first,
        {
            "20260230": False,
            "25032026": True,
            "00000000": True,
            "2026031": None,
            None: None,
        },
    ),
    "ISO date": (
        times.parse_iso_date,
        {
            "2024-02-29": date(2024, 2, 29),
            "2026-02-29": None,
            "2026-2-1": None,
            "0000-01-01": None,
        },
    ),
    "French date": (
        times.parse_french_date,
        {"31/12/2026": date(2026, 12, 31), "12/31/2026": None, "1/2/2026": None},
    ),
    "time": (
        times.parse_iso_timestamp,
        {
            "2026-03-29T02:30:00": datetime(2026, 3, 29, 2, 30),
            "2026-03-29 02:30:00": None,
            "2026-03-29T24:00:00": None,
            "2026-03-29T23:59:60": None,
            "2026-03-29T02:30:00Z": None,
            "2026-03-29T02:30:00.5": None,
        },
    ),
    "time with fraction": (
        lambda value: times.parse_iso_timestamp(value, fraction=True),
        {
            "2026-01-01T00:00:00.123456789": datetime(2026, 1, 1, 0, 0, 0, 123456),
            "2026-01-01T00:00:00.": None,
        },
    ),
}


@pytest.mark.parametrize("rule", TEXT_RULES)
def test_text_rule(spark, rule):
    transform, expected = TEXT_RULES[rule]
    values_df = create_df(spark, [(value,) for value in expected], "value string")
    assert collect_by_key(values_df, "value", transform("value")) == expected


def test_windows_1252_decoding_matches_python(spark):
    assigned_chars = bytes(range(256)).decode("cp1252", "ignore")
    content = lit(assigned_chars.encode("cp1252"))
    assert (
        spark.range(1)
        .select(text.latin_1_to_windows_1252(text.decode_latin_1(content)))
        .first()[0]
        == assigned_chars
    )


def test_net_amount_rounds_half_away_from_zero(spark):
    cases = [
        ("100.00", "12.5", "87.50"),
        ("0.05", "10", "0.05"),
        ("-0.05", "10", "-0.05"),
        ("9.99", None, "9.99"),
        (None, "5", None),
    ]
    rows = [tuple(value and Decimal(value) for value in case) for case in cases]
    amounts_df = create_df(
        spark, rows, "amount decimal(18,2), pct decimal(9,4), expected decimal(18,2)"
    )
    for net, expected in amounts_df.select(
        numbers.net_of_discount("amount", "pct"), "expected"
    ).collect():
        assert net == expected


def test_percentage_rounds_half_up_and_handles_zero_denominator(spark):
    counts_df = create_df(
        spark, [(1, 16), (1, 3), (0, 0), (10**15, 10**15)], "part bigint, whole bigint"
    )
    actual = collect_by_key(counts_df, "whole", numbers.percentage("part", "whole", 1))
    assert actual == {
        16: Decimal("6.3"),
        3: Decimal("33.3"),
        0: None,
        10**15: Decimal(100),
    }


def test_elapsed_time_ignores_daylight_saving(spark):
    start = times.timestamp_ntz_literal(datetime(2026, 3, 28, 12))
    expected_by_end = {
        datetime(2026, 3, 29, 12): (1, 24.0),
        datetime(2026, 3, 30, 11, 30): (1, 47.5),
        datetime(2026, 3, 26, 13): (-1, -47.0),
        None: (None, None),
    }
    df = create_df(spark, [(end,) for end in expected_by_end], "end timestamp_ntz")
    assert (
        collect_by_key(
            df,
            "end",
            times.whole_days_between(start, "end"),
            times.hours_between(start, "end"),
        )
        == expected_by_end
    )
