"""Queries that run each corpus operator over its full input table in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``labels`` (doc_id, quality, toxic), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import language, packing, toxicity
from tillhouse.llm.decontamination import Decontaminator
from tillhouse.llm.html_text import extract_text
from tillhouse.llm.jaccard import JaccardJoin
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.search import Bm25Search
from tillhouse.llm.substring_dedup import remove_repeated_words
from tillhouse.llm.suffix_dedup import remove_repeated_bytes

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer() -> str:
    """Return the path to the byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _in_fold(num_folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 3-word shingle count and its connected component at Jaccard similarity >= 0.9."""
    return JaccardJoin(shingle_words=3, threshold=0.9).components(
        read_table(spark, data_dir, "documents")
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, with the coverage and span of every detected notice."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "licenses", "notices"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains, either verbatim or re-parameterized."""
    return Decontaminator().report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of each web page."""
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "title", "text"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with one of five folds held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = _in_fold(5, 0)
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    model = toxicity.train(
        toxicity.join_labels(docs.filter(~is_held_out), train_labels)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "n_matches"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with one of three folds held out."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(3, 1)
    model = language.train(docs.filter(~is_held_out))
    return model.identify(docs).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document deduplication stats after removing 50-byte substrings seen in earlier documents."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_length=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document deduplication stats after removing 13-word sequences seen in earlier documents."""
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    deduplicated = remove_repeated_words(
        read_table(spark, data_dir, "documents"), window=13
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def most_relevant_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 results for every hundredth document, using its full text as the query."""
    docs = read_table(spark, data_dir, "documents")
    return Bm25Search(k=10).top_k(
        docs, docs.filter("doc_id % 100 = 0").selectExpr("doc_id AS query_id", "text")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.tokenize(
        docs, tokenizer_file or default_tokenizer(), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
