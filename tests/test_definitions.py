"""Test that every query with reference SQL returns the same result as that SQL."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.support import REFERENCE_SQL, NO_BROADCAST, assert_matches_reference_sql
from tillhouse.queries.catalogue import QUERIES

# Edge-case tables are tested with shuffle joins (as on a large cluster), a non-UTC time zone and ANSI mode off.
ADVERSE_SPARK_CONF = {
    **NO_BROADCAST,
    "spark.sql.session.timeZone": "Europe/Paris",
    "spark.sql.ansi.enabled": "false",
}

EMPTY_TABLE_QUERIES = (
    "bronze_column_profile",
    "customer_identity_groups",
    "customer_rfm_scores",
    "distribution_global",
    "elt_resume_after_stop",
    "silver_build",
    "stream_distribution_global",
    "table_metadata",
)

CASES = [
    *(
        (tables, name)
        for tables in ("small_data", "odd_data")
        for name in REFERENCE_SQL
    ),
    *(("empty_data", name) for name in EMPTY_TABLE_QUERIES),
]


def check(spark: SparkSession, name: str, data_dir: str) -> None:
    assert_matches_reference_sql(QUERIES[name](spark, data_dir), name, data_dir)


@pytest.fixture(scope="module")
def checks(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since a single case on tables this small leaves most cores idle."""
    adverse_session = spark.newSession()
    for key, value in ADVERSE_SPARK_CONF.items():
        adverse_session.conf.set(key, value)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["tables"], case["name"]): pool.submit(
                check,
                adverse_session if case["tables"] == "odd_data" else spark,
                case["name"],
                request.getfixturevalue(case["tables"]),
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_reference_sql(checks, tables, name):
    checks[tables, name].result()
