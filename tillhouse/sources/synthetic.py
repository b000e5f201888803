"""Generate synthetic customers and purchases at any scale, for demos and load tests.

Output is deterministic for a given seed, regardless of partitioning.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.draws import KeyedRandom

# The demo shop's countries and products, spelt as in its exports.
COUNTRIES = (
    "France",
    "Germany",
    "Spain",
    "Italy",
    "Belgium",
    "Netherland",
    "Switzerland",
    "UK",
    "Canada",
)
PRODUCTS = (
    "Laptop",
    "Phone",
    "Tablet",
    "Headphones",
    "Monitor",
    "Keyboard",
    "Mouse",
    "Webcam",
    "Speaker",
    "Charger",
)

_GIVEN_NAMES = (
    "Alix",
    "Bastien",
    "Chloe",
    "Dario",
    "Elin",
    "Farid",
    "Greta",
    "Hugo",
    "Ines",
    "Jonas",
)
_FAMILY_NAMES = (
    "Aubert",
    "Berg",
    "Costa",
    "Dumas",
    "Evans",
    "Ferri",
    "Gomez",
    "Huber",
    "Imhof",
    "Jansen",
)

_SIGNUP_DAYS = 3 * 365
_PURCHASE_SECONDS = 365 * 24 * 3600
_LOWEST_CENTS, _HIGHEST_CENTS = 10_00, 500_00


def customer_ids(spark: SparkSession, count: int) -> DataFrame:
    """Generate ``id_client`` values from 1 to ``count``."""
    return spark.range(1, count + 1).toDF("id_client")


def customers(ids: DataFrame, today: date, seed: int = 42) -> DataFrame:
    """Generate one customer per ``id_client``, with a unique email and a sign-up date in the last three years."""
    rng = KeyedRandom(seed, ("id_client",))
    given_name = rng.choice("given", _GIVEN_NAMES)
    family_name = rng.choice("family", _FAMILY_NAMES)
    return ids.select(
        "id_client",
        F.concat_ws(" ", given_name, family_name).alias("nom"),
        F.lower(
            F.format_string("%s.%s%d@example.com", given_name, family_name, "id_client")
        ).alias("email"),
        F.date_sub(F.lit(today), rng.integer("signup", 0, _SIGNUP_DAYS)).alias(
            "date_inscription"
        ),
        rng.choice("country", COUNTRIES).alias("pays"),
    )


def purchases(
    ids: DataFrame, today: date, average: int = 15, seed: int = 42
) -> DataFrame:
    """Generate 1 to ``2 * average`` purchases per ``id_client``, dated in the year before ``today``.

    Each customer is assigned a range of purchase IDs, so IDs are unique without a global counter but have
    gaps. They wrap around at 18 digits, the longest ID that can be parsed.
    """
    max_purchases = 2 * average
    num_purchases = KeyedRandom(seed, ("id_client",)).integer(
        "purchases", 1, max_purchases
    )
    rng = KeyedRandom(seed, ("id_client", "position"))
    age = F.make_dt_interval(secs=rng.integer("time", 1, _PURCHASE_SECONDS))
    amount_cents = rng.integer("amount", _LOWEST_CENTS, _HIGHEST_CENTS)
    return ids.select(
        "id_client", F.explode(F.sequence(F.lit(1), num_purchases)).alias("position")
    ).select(
        F.expr(
            f"bigint(((id_client - 1BD) * {max_purchases} + position) % {10**18}) AS id_achat"
        ),
        "id_client",
        (F.lit(today).cast("timestamp_ntz") - age).alias("date_achat"),
        (amount_cents.cast("decimal(18,2)") / 100)
        .cast("decimal(18,2)")
        .alias("montant"),
        rng.choice("product", PRODUCTS).alias("produit"),
    )
