"""Enrich streaming purchases with the customer's country, allowing for late-arriving customers.

A purchase matches the valid customer record with the lowest ``seq`` among those delivered by its
deadline, ``wait_days`` after its own delivery. A lower ``seq`` can arrive until then, so even a matched
purchase is emitted only once the customer watermark has passed its deadline. Both streams must
therefore arrive in ``delivered_on`` order.

Spark's stream-stream join would keep all purchases for a hot key in one state partition and emit every
candidate. Pending purchases and candidate customers are therefore stored in lake tables.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators import cleaning
from tillhouse.operators.frames import union_tables
from tillhouse.operators.joins import lookup, build_pruning_filter
from tillhouse.runtime import run_concurrently, materialize
from tillhouse.sources.lake import Lake, Table, Transaction
from tillhouse.specs import ARRIVAL_COLUMNS, CUSTOMERS, PURCHASES
from tillhouse.streaming import runner

# Customer records that can still match: those with a lower seq than all records for that ID from earlier days.
CANDIDATE_CUSTOMERS = Table(
    "state/candidate_customers",
    {**ARRIVAL_COLUMNS, "id_client": "BIGINT", "pays": "STRING"},
    cluster_by="id_client",
)

WAITING_PURCHASES = Table(
    "state/waiting_purchases",
    {
        **ARRIVAL_COLUMNS,
        "id_achat": "BIGINT",
        "id_client": "BIGINT",
        "deadline": "DATE",
    },
)

MATCHED_PURCHASES = Table(
    "live/matched_purchases",
    {
        "seq": "BIGINT",
        "id_achat": "BIGINT",
        "id_client": "BIGINT",
        "pays": "STRING",
        "status": "STRING",
    },
)

# Progress marker for the latest delivery date seen in the customer stream.
_CUSTOMER_WATERMARK_KEY = "matching.customers_until"


def match_purchases(
    raw_purchases: DataFrame,
    raw_customers: DataFrame,
    lake: Lake,
    wait_days: int = 7,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each purchase to ``MATCHED_PURCHASES`` once, with status ``ready``, ``waited`` or ``expired``."""
    combined_stream = union_tables(
        [
            raw_purchases.selectExpr(
                *ARRIVAL_COLUMNS, "id_achat", "id_client", "true AS is_purchase"
            ),
            raw_customers.selectExpr(
                *ARRIVAL_COLUMNS, "id_client", "email", "pays", "false AS is_purchase"
            ),
        ]
    )

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        purchases = cleaning.usable(
            batch_df.filter("is_purchase"), PURCHASES.only("id_client")
        )
        customers = cleaning.usable(
            batch_df.filter("NOT is_purchase"), CUSTOMERS.only("pays")
        )
        deadline = F.date_add("delivered_on", wait_days)
        writes = [
            partial(
                transaction.append,
                WAITING_PURCHASES,
                purchases.withColumn("deadline", deadline),
            ),
            partial(_update_candidates, transaction, customers),
        ]
        run_concurrently(lake.spark, writes)
        # More customers may still arrive on the watermark date, so only earlier deadlines have passed.
        _resolve_due_purchases(
            transaction,
            F.expr(f"deadline < DATE '{transaction.mark(_CUSTOMER_WATERMARK_KEY)}'"),
        )

    return runner.start(
        combined_stream, lake, "matching", process_batch, interval=interval
    )


def flush_waiting_purchases(lake: Lake) -> None:
    """Resolve all pending purchases against the known customers. Call once the input has ended."""
    with lake.transaction() as transaction:
        _resolve_due_purchases(transaction, F.lit(True))


def _update_candidates(transaction: Transaction, customers: DataFrame) -> None:
    """Append the batch's customer records that can still match, and advance the watermark."""
    incoming = materialize(_get_first_candidate_per_day(customers))
    existing = _filter_candidates_by_customer(
        transaction.read(CANDIDATE_CUSTOMERS), incoming
    )
    transaction.append(
        CANDIDATE_CUSTOMERS,
        _prune_candidates(existing.unionByName(incoming)).join(
            incoming, "seq", "left_semi"
        ),
    )
    max_date = incoming.agg(F.max("delivered_on")).first()[0] or date.min
    transaction.set_mark(
        _CUSTOMER_WATERMARK_KEY,
        max(max_date.isoformat(), transaction.mark(_CUSTOMER_WATERMARK_KEY, "")),
    )


def _resolve_due_purchases(transaction: Transaction, is_due: Column) -> None:
    due_purchases = transaction.read(WAITING_PURCHASES).filter(is_due)
    if due_purchases.isEmpty():
        return
    writes = [
        partial(
            transaction.append,
            MATCHED_PURCHASES,
            _match(due_purchases, transaction.read(CANDIDATE_CUSTOMERS)),
        ),
        partial(
            transaction.rewrite,
            WAITING_PURCHASES,
            is_due,
            lambda df: df.filter(~is_due),
        ),
    ]
    run_concurrently(transaction.spark, writes)


def _get_first_candidate_per_day(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("id_client", "delivered_on").agg(
        F.expr("min(seq) AS seq"), F.expr("min_by(pays, seq) AS pays")
    )


def _filter_candidates_by_customer(candidates: DataFrame, df: DataFrame) -> DataFrame:
    """Return the candidates whose customer ID appears in ``df``, pruning files by ID range."""
    customer_ids = df.select("id_client")
    return candidates.filter(build_pruning_filter(customer_ids, "id_client")).join(
        customer_ids.distinct(), "id_client", "left_semi"
    )


def _prune_candidates(candidates: DataFrame) -> DataFrame:
    """Keep the candidates whose ``seq`` is lower than all of that customer's records from earlier days.

    This leaves one row per customer when ``seq`` follows delivery order, and at most one per day otherwise.
    """
    window = Window.partitionBy("id_client").orderBy("delivered_on")
    return (
        _get_first_candidate_per_day(candidates)
        .withColumn("lowest", F.min("seq").over(window))
        .filter("seq = lowest")
    )


def _match(purchases: DataFrame, candidates: DataFrame) -> DataFrame:
    """Match each due purchase to the lowest-``seq`` candidate delivered by its deadline."""
    candidates_by_customer = (
        _filter_candidates_by_customer(candidates, purchases)
        .groupBy("id_client")
        .agg(F.expr("collect_list(struct(seq, delivered_on, pays)) AS contenders"))
    )
    status_expr = """
        CASE WHEN winner IS NULL THEN 'expired'
             WHEN winner.delivered_on <= delivered_on THEN 'ready'
             ELSE 'waited' END AS status
    """
    return (
        lookup(purchases, candidates_by_customer, ["id_client"], spread_by="seq")
        .withColumn(
            "winner",
            F.expr(
                "array_min(filter(contenders, row -> row.delivered_on <= deadline))"
            ),
        )
        .selectExpr("seq", "id_achat", "id_client", "winner.pays", status_expr)
    )
