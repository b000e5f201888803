"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages
except the last return exactly the ``documents`` columns. Empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import execution, language, packing, queries, suffix_dedup
from tillhouse.llm.decontamination import Decontaminator
from tillhouse.llm.jaccard import JaccardJoin

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or matches none of the corpus's languages.

    The model is trained on documents with a ``lang`` label and applied to all documents, labelled or not.
    If no document has a ``lang``, every text containing a letter is kept.
    """
    return language.train(docs).recognised(docs.select(DOCUMENT_COLUMNS))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per cluster of exact and near duplicates. Drop rows with a null id."""
    return JaccardJoin(shingle_words=5, threshold=0.8).deduplicate(
        docs.select(DOCUMENT_COLUMNS)
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 50 bytes that occur in an earlier document, then drop blank documents."""
    deduped_df = suffix_dedup.remove_repeated_bytes(
        docs, min_length=50, whole_characters=True, carry=["lang", "source"]
    )
    non_blank_df = deduped_df.withColumn("text", F.col("kept").cast("string")).filter(
        F.col("text").rlike(r"\S")
    )
    return non_blank_df.withColumn("n_chars", F.length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a verbatim or re-parameterised item from the ``benchmark`` table in ``sf_dir``."""
    return Decontaminator().clean(
        docs.select(DOCUMENT_COLUMNS), queries.read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a 1,024-token sequence."""
    pieces_df = packing.tokenize(
        docs,
        queries.default_tokenizer(),
        queries.END_OF_DOCUMENT,
        queries.SEQUENCE_TOKENS,
    )
    return packing.pack(pieces_df, queries.SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = execution.materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
