from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, create_df
from tillhouse.operators.dashboard import parse_table_responses, build_revenue_table
from tillhouse.sources import inputs


@pytest.fixture
def daily_sales(spark):
    rows = [
        (1, "Spain", Decimal(3)),
        (2, "Spain", Decimal(2)),
        (2, "France", Decimal(5)),
        (3, "Italy", None),
    ]
    dated_rows = [(date(2024, 12, day), *rest) for day, *rest in rows]
    return create_df(
        spark, dated_rows, "date_achat DATE, pays STRING, montant DECIMAL(18,2)"
    )


def test_single_granularity_ranking_breaks_ties_by_country(daily_sales):
    expected = [("France", 5.0, 1), ("Spain", 5.0, 2), ("Italy", 0.0, 3)]
    assert_same_rows(
        build_revenue_table(daily_sales, ["Mois"]),
        [("Mois", "2024-12", *row) for row in expected],
    )


def test_parses_duplicate_json_keys_with_default_session_config(spark):
    body = r"""[{"annee": "2024", "x": 1, "x": 2, "chiffre_affaires": 1.5}, {"annee": "2025"}, "{\"annee\":\"1\"}"]"""
    response = (1, datetime(2025, 1, 1), "ca_by_year_country", 200, 1, 1, body)
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    parsed_df = parse_table_responses(
        create_df(spark, [response] * 2, inputs.API_RESPONSES.schema)
    )
    expected = [(1, "2024", 1.5), (2, "2025", None), (3, None, None)]
    assert_same_rows(
        parsed_df.select("doc_no", "periode", "chiffre_affaires"), expected
    )


def test_unknown_granularity_raises(daily_sales):
    with pytest.raises(ValueError, match="Semaine"):
        build_revenue_table(daily_sales, ["Semaine"])
