"""Test the reports against hand-calculated results for a small synthetic dataset."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

import pytest

from tests.odd_tables import write_tables
from tests.support import assert_same_rows, collect_rows
from tillhouse.queries.catalogue import QUERIES
from tillhouse.runtime import run_concurrently

Y23, Y24 = JAN23, JAN24 = date(2023, 1, 1), date(2024, 1, 1)
FEB23 = date(2023, 2, 1)
DEC23 = date(2023, 12, 1)
BUSY_DAY = date(2024, 1, 20)

# Dee is dropped for duplicating Ana's email, Eli has no email, Fay has no country, and Ana moves to Spain.
CUSTOMERS = [
    (1, date(2023, 1, 10), "1", "Ana", "a", "2023-01-10", "France"),
    (2, date(2023, 1, 20), "2", "Ben", "b", "2023-01-20", "France"),
    (3, date(2023, 2, 20), "3", "Cam", "c", "2023-02-01", "Spain"),
    (4, date(2023, 2, 20), "4", "Dee", "a", "2023-02-20", "Italy"),
    (5, date(2023, 2, 20), "5", "Eli", None, "2023-02-20", "Spain"),
    (6, date(2023, 2, 20), "6", "Fay", "f", "soon", "N/A"),
    (7, date(2024, 1, 1), "1.0", "Ana", "a", "2023-01-10", "Spain"),
]

# Purchase 3 is corrected ten days later, and the last row has no id.
PURCHASES = [
    (1, date(2023, 1, 15), "1", "1", "2023-01-15", "100", "Lamp"),
    (2, date(2023, 12, 30), "2", "2", "2023-12-30", "40", "Lamp"),
    (3, date(2024, 1, 2), "3", "1", "2024-01-02", "60", "Desk"),
    (4, date(2024, 1, 12), "3", "1", "2024-01-02", "90", "Desk"),
    (5, BUSY_DAY, "4", "3", "2024-01-20", "40", "Lamp"),
    (6, BUSY_DAY, "5", "4", "2024-01-20", "7", "Lamp"),
    (7, BUSY_DAY, "6", "5", "2024-01-20", "5", "Lamp"),
    (8, BUSY_DAY, "7", "6", "2024-01-21", "3", "Lamp"),
    (9, BUSY_DAY, "8", None, "2024-01-20", "2", "Lamp"),
    (10, BUSY_DAY, "9", "99", None, "1", None),
    (11, BUSY_DAY, None, "2", "2024-01-20", "1000", "Lamp"),
]

NOON = datetime(2024, 1, 20, 12)
RESPONSES = [
    (1, NOON, "metadata/a", 200, 10, 20, None),
    *[(2, NOON, "metadata/b", 200, 30, 50, None)] * 2,
    (3, NOON, "metadata/a", 500, 900, 900, None),
    (4, NOON, "health", None, None, None, None),
]

EXPECTED = {
    "ca_cube_country_product": [
        (None, None, None, 10, 7, 348.0),
        (Y24, None, None, 7, 5, 207.0),
        (None, "France", None, 4, 2, 290.0),
        (None, None, "Lamp", 7, 6, 197.0),
        (Y24, None, "Lamp", 5, 4, 57.0),
        (None, "France", "Lamp", 2, 2, 140.0),
        (Y24, "France", None, 2, 1, 150.0),
        *(
            (Y23, country, product, 2, 2, 140.0)
            for country in (None, "France")
            for product in (None, "Lamp")
        ),
        *(
            (year, country, "Desk", 2, 1, 150.0)
            for year in (None, Y24)
            for country in (None, "France")
        ),
        *(
            (year, "Spain", product, 1, 1, 40.0)
            for year in (None, Y24)
            for product in (None, "Lamp")
        ),
    ],
    "ca_running_by_country": [
        (date(2023, 1, 15), "France", 100.0, 100.0, 100.0),
        (date(2023, 12, 30), "France", 40.0, 40.0, 140.0),
        (date(2024, 1, 2), "France", 150.0, 190.0, 150.0),
        (BUSY_DAY, "Spain", 40.0, 40.0, 40.0),
    ],
    "ca_month_year_over_year": [
        (JAN23, "France", 100.0, None, None),
        (DEC23, "France", 40.0, None, None),
        (JAN24, "France", 150.0, 100.0, 0.5),
        (JAN24, "Spain", 40.0, None, None),
    ],
    "revenue_reconciliation": [
        ("2023-01", 1, 100.0, 100.0, 0.0, 0.0),
        ("2023-12", 1, 40.0, 40.0, 0.0, 0.0),
        ("2024-01", 7, 207.0, 190.0, 3.0, 14.0),
        ("undated", 1, 1.0, 0.0, 0.0, 1.0),
    ],
    "orphan_purchases": [
        (None, "no_id", 1, 2.0, BUSY_DAY),
        (4, "repeated_email", 1, 7.0, BUSY_DAY),
        (5, "no_email", 1, 5.0, BUSY_DAY),
        (99, "unknown", 1, 1.0, None),
    ],
    "ca_cleaning_impact": [
        (Y23, "France", 140.0, 140.0, 0.0),
        (Y23, "Spain", 100.0, 0.0, 100.0),
        (Y24, "France", 1150.0, 150.0, 1000.0),
        (Y24, "Spain", 195.0, 40.0, 155.0),
        (Y24, "Italy", 7.0, 0.0, 7.0),
    ],
    "top_customers_by_country": [
        (Y23, "France", 1, 1, 100.0, 100 / 140),
        (Y23, "France", 2, 2, 40.0, 40 / 140),
        (Y24, "France", 1, 1, 150.0, 1.0),
        (Y24, "Spain", 1, 3, 40.0, 1.0),
    ],
    "signup_cohort_retention": [
        (JAN23, 0, 2, 1, 0.5, 100.0),
        (JAN23, 11, 2, 1, 0.5, 40.0),
        (JAN23, 12, 2, 1, 0.5, 150.0),
        (FEB23, 11, 1, 1, 1.0, 40.0),
    ],
    "customer_rfm_scores": [
        (1, 730, 3, 250.0, 2, 4, 4),
        (2, 733, 1, 40.0, 1, 1, 2),
        (3, 712, 1, 40.0, 3, 1, 2),
        (6, 711, 1, 3.0, 4, 1, 1),
    ],
    "ca_by_country_at_purchase": [
        (JAN23, "France", 1, 100.0),
        (DEC23, "France", 1, 40.0),
        (JAN24, "Spain", 3, 190.0),
        (JAN24, "Italy", 1, 7.0),
    ],
    "ca_by_identity_country": [
        (Y23, "France", 2, 140.0),
        (Y24, "France", 1, 157.0),
        (Y24, "Spain", 2, 45.0),
    ],
    "bronze_column_profile": [
        ("clients", "id_client", 7, 0, 0, 7, 3, "1", 1),
        ("clients", "nom", 7, 0, 0, 6, 3, "Ana", 2),
        ("clients", "email", 7, 1, 0, 4, 1, "a", 3),
        ("clients", "date_inscription", 7, 0, 1, 5, 10, "2023-01-10", 2),
        ("clients", "pays", 7, 1, 0, 3, 6, "Spain", 3),
        ("achats", "id_achat", 11, 1, 0, 9, 1, "3", 2),
        ("achats", "id_client", 11, 1, 0, 7, 2, "1", 3),
        ("achats", "date_achat", 11, 1, 0, 5, 10, "2024-01-20", 5),
        ("achats", "montant", 11, 0, 0, 10, 4, "40", 2),
        ("achats", "produit", 11, 1, 0, 2, 4, "Lamp", 8),
    ],
    "api_response_times": [
        (BUSY_DAY, "metadata", 3, 1, 10, 30, 35.0),
        (BUSY_DAY, "health", 1, 1, None, None, None),
    ],
    "delivery_delays": [
        ("clients", JAN23, 2, 0, 0, 0, 0, 0, 0),
        ("clients", FEB23, 3, 1, 0, 1, 0, 19, 19),
        ("clients", JAN24, 1, 0, 0, 1, 356, 356, 356),
        ("achats", JAN23, 1, 0, 0, 0, 0, 0, 0),
        ("achats", DEC23, 1, 0, 0, 0, 0, 0, 0),
        ("achats", JAN24, 8, 1, 1, 1, 0, 10, 10),
    ],
    "ca_resend_impact": [
        (JAN23, 1, 100.0, 1, 100.0, 0.0),
        (DEC23, 1, 40.0, 1, 40.0, 0.0),
        (JAN24, 7, 207.0, 6, 147.0, 60.0),
    ],
    "ca_growth_bridge": [
        (Y23, 0.0, 140.0, 0.0, 0.0, 0.0, 0.0, 140.0),
        (Y24, 140.0, 55.0, 0.0, 50.0, -40.0, 2.0, 207.0),
    ],
}

# Conditions that every result row must satisfy, for any input.
INVARIANTS = {
    "revenue_reconciliation": "abs(ca_with_country + ca_no_country + ca_unknown_buyer - ca_total) < 0.005",
    "ca_growth_bridge": """abs(ca_annee_precedente + ca_new + ca_returned + ca_retained + ca_lost + ca_anonymous
                               - chiffre_affaires) < 0.005""",
    "customer_rfm_scores": """score_r = min(score_r) OVER (PARTITION BY recence)
                              AND score_f = min(score_f) OVER (PARTITION BY nb_achats)
                              AND score_m = min(score_m) OVER (PARTITION BY chiffre_affaires)""",
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, list[tuple]]:
    tables = {
        "clients_bronze": CUSTOMERS,
        "achats_bronze": PURCHASES,
        "api_responses": RESPONSES,
    }
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), tables)

    def run_query(name: str) -> list[tuple]:
        return collect_rows(QUERIES[name](spark, data_dir))

    return dict(
        zip(
            EXPECTED,
            run_concurrently(spark, [partial(run_query, name) for name in EXPECTED]),
            strict=True,
        )
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(results, name):
    assert_same_rows(results[name], EXPECTED[name])


@pytest.mark.parametrize("name", INVARIANTS)
def test_report_invariant_holds_on_edge_cases(spark, odd_data, name):
    assert set(
        collect_rows(QUERIES[name](spark, odd_data).selectExpr(INVARIANTS[name]))
    ) == {(True,)}
