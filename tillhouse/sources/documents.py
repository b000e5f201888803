"""Document store backends for collections of flat documents."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import Protocol
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.document_specs import Collection
from tillhouse.functions import json_text
from tillhouse.runtime import materialize
from tillhouse.sources.lake import Lake, Table


class DocumentReader(Protocol):
    """Interface for reading document collections."""

    def read(self, collection: Collection) -> DataFrame:
        """Read the collection's ``_id`` and declared fields."""


class DocumentStore(DocumentReader, Protocol):
    """Interface for reading and writing document collections."""

    def replace(self, collection: Collection, documents_df: DataFrame) -> None:
        """Overwrite the collection with ``documents_df``, which must have ``_id`` and the declared fields."""

    def update(self, collection: Collection, remove: DataFrame, add: DataFrame) -> None:
        """Delete the documents in ``remove`` by ``_id`` and insert those in ``add``."""


class DumpReader:
    """Reads collections from a dump with columns ``doc_id``, ``kpi`` (the collection name) and ``body``."""

    def __init__(self, dump_df: DataFrame):
        self._dump = dump_df

    def read(self, collection: Collection) -> DataFrame:
        documents_df = self._dump.filter(F.col("kpi") == collection.name)
        return collection.parse(documents_df.withColumnRenamed("doc_id", "_id"))


class JsonStore:
    """Stores each collection as a directory of JSON Lines files at ``<location>/<collection>``."""

    def __init__(self, spark: SparkSession, location: str):
        self._lake = Lake(spark, location)

    @staticmethod
    def _table(name: str) -> Table:
        id_expr = "from_json(body, '_id STRING')._id AS _id"
        # Escape the name to prevent path traversal, since it may come from a dump.
        dir_name = quote(name, safe="").replace(".", "%2E")
        return Table(
            dir_name, {"body": "STRING"}, file_format="text", derived=(id_expr,)
        )

    @staticmethod
    def _bodies(collection: Collection, documents_df: DataFrame) -> DataFrame:
        return documents_df.select(
            json_text.to_document("_id", *collection.fields).alias("body")
        )

    def documents(self, name: str) -> DataFrame:
        """Read the raw ``body`` and ``_id`` of any collection, declared or not."""
        return self._lake.read(self._table(name))

    def read(self, collection: Collection) -> DataFrame:
        return collection.parse(self.documents(collection.name))

    def replace(self, collection: Collection, documents_df: DataFrame) -> None:
        self._lake.replace(
            self._table(collection.name), self._bodies(collection, documents_df)
        )

    def update(self, collection: Collection, remove: DataFrame, add: DataFrame) -> None:
        """Delete ``remove`` by ``_id`` and insert ``add`` in one transaction. Other documents are kept verbatim."""
        with self._lake.transaction() as transaction:
            transaction.overwrite_keys(
                self._table(collection.name), remove, self._bodies(collection, add)
            )

    def restore(self, dump_df: DataFrame) -> None:
        """Restore a dump (see ``DumpReader``), overwriting the collections it contains.

        The document ID is appended as the last field, so it overrides any ``_id`` already in the body. A
        body that is not a JSON object is preserved as a string in the ``_unparsed`` field.
        """
        body_expr = r"""
            CASE
              WHEN nb_fields > 0 THEN regexp_replace(translate(body, '\r\n', '  '), r'}\s*\z', ',')
                || substr(to_json(struct(_id)), 2)
              WHEN nb_fields = 0 THEN to_json(struct(_id))
              ELSE to_json(struct(_id, body AS _unparsed))
            END AS body
        """
        num_fields = F.when(
            json_text.parse("body", ["_id"]).isNotNull(),
            F.array_size(F.json_object_keys("body")),
        )
        documents_df = dump_df.withColumns(
            {"_id": F.col("doc_id"), "nb_fields": num_fields}
        )

        with self._lake.transaction() as transaction:
            folder = transaction.folder
            staging_dir = transaction.new_folder()
            documents_df.selectExpr("kpi", body_expr).write.partitionBy("kpi").text(
                folder.locate(staging_dir)
            )
            for partition_dir in folder.entries(staging_dir):
                table = self._table(unquote(partition_dir.removeprefix("kpi=")))
                transaction.replace_with_files(table, f"{staging_dir}/{partition_dir}")


class ColumnarStore:
    """Stores each collection as a Parquet or ORC table, for consumers that prefer typed columns to JSON."""

    def __init__(self, spark: SparkSession, location: str, file_format: str):
        self._lake = Lake(spark, location)
        self._file_format = file_format

    def _table(self, collection: Collection) -> Table:
        return Table(collection.name, collection.columns, file_format=self._file_format)

    def read(self, collection: Collection) -> DataFrame:
        return self._lake.read(self._table(collection))

    def replace(self, collection: Collection, documents_df: DataFrame) -> None:
        self._lake.replace(self._table(collection), documents_df)

    def update(self, collection: Collection, remove: DataFrame, add: DataFrame) -> None:
        with self._lake.transaction() as transaction:
            transaction.overwrite_keys(self._table(collection), remove, add)


class MongoStore:
    """Stores collections in the MongoDB database specified by a connection string.

    Requires the MongoDB Spark connector on the classpath. Its overwrite mode truncates a collection before
    inserting, so unlike in the other stores, writes are not atomic and readers may see partial data.
    """

    def __init__(self, spark: SparkSession, uri: str):
        self._spark = spark
        self._uri = uri

    def _options(self, collection: Collection) -> Mapping[str, str]:
        return {"connection.uri": self._uri, "collection": collection.name}

    def read(self, collection: Collection) -> DataFrame:
        schema = Table(collection.name, collection.columns).schema
        return self._spark.read.load(
            format="mongodb", schema=schema, **self._options(collection)
        )

    def replace(self, collection: Collection, documents_df: DataFrame) -> None:
        writer = documents_df.select(*collection.columns).write
        writer.save(format="mongodb", mode="overwrite", **self._options(collection))

    def update(self, collection: Collection, remove: DataFrame, add: DataFrame) -> None:
        """Upsert ``add`` by ``_id``. Deletes require a full rewrite, as the connector cannot delete documents."""
        upserts_df = materialize(add.select(*collection.columns))
        if remove.join(upserts_df, "_id", "left_anti").isEmpty():
            upserts_df.write.save(
                format="mongodb",
                mode="append",
                operationType="replace",
                **self._options(collection),
            )
        else:
            retained_df = self.read(collection).join(remove, "_id", "left_anti")
            self.replace(collection, materialize(retained_df.unionByName(upserts_df)))


STORE_FORMATS = {
    "json": JsonStore,
    "parquet": partial(ColumnarStore, file_format="parquet"),
    "orc": partial(ColumnarStore, file_format="orc"),
    "mongodb": MongoStore,
}


def open_store(
    spark: SparkSession, location: str, store_format: str = "json"
) -> DocumentStore:
    """Open a document store in one of the ``STORE_FORMATS``, given a directory or connection string."""
    return STORE_FORMATS[store_format](spark, location)
