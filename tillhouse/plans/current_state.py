"""Current-state tables with one row per ID, where later deliveries overwrite earlier ones (SCD Type 1).

Silver keeps each customer's first row and all duplicate purchases. These tables hold the latest
state instead, with resent rows deduplicated and corrections applied.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators import cleaning, skew
from tillhouse.plans import silver
from tillhouse.runtime import bounded_tasks, run_concurrently
from tillhouse.sources.lake import Lake, Table
from tillhouse.specs import CUSTOMERS, PURCHASES, FileSpec

# With this many buckets, a key in a non-skewed bucket fills at most a quarter of a partition.
_BUCKETS_PER_PARTITION = 8


@dataclass(frozen=True)
class CurrentState:
    """Maintain the latest valid row (highest ``seq``) per ``key`` for one spec."""

    spec: FileSpec
    key: str

    @property
    def table(self) -> Table:
        history_cols = {"first_delivered_on": "DATE", "nb_deliveries": "BIGINT"}
        columns = {**silver.TABLES[self.spec].columns, **history_cols}
        return Table(f"current/{self.spec.name}", columns)

    @property
    def _applied(self) -> Table:
        return Table(f"state/applied_{self.spec.name}", {"seq": "BIGINT"})

    def upsert(self, lake: Lake, delivered: DataFrame) -> None:
        """Upsert delivered rows in any order, skipping previously applied rows to avoid double counting.

        New and stored rows are range-partitioned by key in a single shuffle. This co-locates each key's rows
        and gives each file one key range, so later upserts touch few files. The partitions are sorted, so the
        task count scales with the combined size of both inputs.
        """
        with lake.transaction() as transaction, bounded_tasks(
            delivered, transaction.read(self.table)
        ):
            new_rows = cleaning.filter_new_rows(
                delivered, transaction.read(self._applied)
            )
            updates = cleaning.usable(new_rows, self.spec).selectExpr(
                "*", "delivered_on AS first_delivered_on", "1L AS nb_deliveries"
            )

            def merge(stored: DataFrame) -> DataFrame:
                return self._latest(
                    stored.unionByName(self._thinned(updates)).repartitionByRange(
                        self.key
                    )
                )

            write_jobs = [
                lambda: transaction.append(self._applied, new_rows),
                lambda: transaction.rewrite(
                    self.table, updates.select(self.key).distinct(), merge
                ),
            ]
            run_concurrently(lake.spark, write_jobs)

    def _thinned(self, df: DataFrame) -> DataFrame:
        """Pre-aggregate each skewed key to one row, since range partitioning cannot split a key."""
        num_buckets = (
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            * _BUCKETS_PER_PARTITION
        )
        skewed_buckets = skew.crowded_slots(df, self.key, num_buckets)
        if not skewed_buckets:
            return df
        is_skewed = skew.bucket_for_key(self.key, num_buckets).isin(skewed_buckets)
        return df.filter(~is_skewed).unionByName(self._latest(df.filter(is_skewed)))

    def _latest(self, df: DataFrame) -> DataFrame:
        value_cols = [
            name for name in silver.TABLES[self.spec].columns if name != self.key
        ]
        return df.groupBy(self.key).agg(
            *[F.expr(f"max_by({name}, seq) AS {name}") for name in value_cols],
            F.expr("min(first_delivered_on) AS first_delivered_on"),
            F.expr("sum(nb_deliveries) AS nb_deliveries"),
        )

    def changes_since(self, lake: Lake, start_date: date) -> DataFrame:
        """Return all stored rows with the ``action`` applied by deliveries on or after ``start_date``."""
        action = (
            F.when(F.col("first_delivered_on") >= start_date, "inserted")
            .when(F.col("delivered_on") >= start_date, "updated")
            .otherwise("kept")
        )
        return lake.read(self.table).withColumn("action", action)


CURRENT_CUSTOMERS = CurrentState(CUSTOMERS, "id_client")
CURRENT_PURCHASES = CurrentState(PURCHASES, "id_achat")
