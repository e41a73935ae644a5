"""Jobs over the tables of a folder: each reads whole tables and returns a whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medrecon.llm.class_ngrams import score_texts
from medrecon.llm.decontaminate import find_leaks
from medrecon.llm.embedding_dedup import dedup_embeddings
from medrecon.llm.html_text import extract_main_text
from medrecon.llm.language_crf import fit_languages, predict_languages
from medrecon.llm.license_scan import scan_licenses
from medrecon.llm.paragraph_dedup import repeated_passages
from medrecon.llm.sentencepiece_codec import encode_texts, load_pieces
from medrecon.llm.shingle_join import link_documents
from medrecon.llm.subvector_clusters import cluster_vectors


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    return scan_licenses(_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(_table(spark, root, "pages"))


def class_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a class-based bigram model of the training part."""
    return score_texts(_table(spark, root, "documents"), "crc32(cast(doc_id as string)) % 7 = 2")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the labelled part that is not held out."""
    held_out = F.expr("crc32(cast(doc_id as string)) % 4 = 2")
    docs = _table(spark, root, "documents")
    model = fit_languages(docs.where(~held_out).select("doc_id", "text", "lang"))
    found = predict_languages(docs.select("doc_id", "text").withColumn("held_out", held_out), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate vectors within each label, by cosine."""
    return dedup_embeddings(_table(spark, root, "embeddings"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every vector with the nearest of eight centroids, after ten exact rounds."""
    return cluster_vectors(_table(spark, root, "embeddings"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return link_documents(_table(spark, root, "documents"), size=3, percent=90)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every place where a benchmark item stands in a document, exactly or with few words changed."""
    return find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of every document that an earlier document holds as well."""
    return repeated_passages(_table(spark, root, "documents"))


def document_tokens(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """SentencePiece tokens of every document; ``model`` defaults to one in ``TOKENIZER_DIR``."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(_table(spark, root, "documents"), load_pieces(path))
