"""Jobs over whole tables of documents and web pages: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm import (
    dart_minhash,
    fingerprints,
    hidden_markov,
    language,
    licences,
    mixing,
    personal_data,
    quality,
    search,
    sentence_pieces,
    warc,
)
from ticketlens.llm.neighbours import with_next_row
from ticketlens.session import output_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and a copy of it whose second half comes from the next document.

    The likeness to the half-replaced copy and to the next document shows how
    the fingerprints tell related from unrelated texts.
    """
    text = F.coalesce("text", F.lit(""))
    paired = with_next_row(read_table(spark, tables_dir, "documents").select("doc_id", "text"), "doc_id",
                           {"text": text, "bins": fingerprints.packed_bins(text)})
    paired = paired.withColumn("n_chars", F.char_length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = paired.withColumn("edited", F.concat(
        F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half)))
    marked = edited.select("doc_id", "n_chars", "bins", "next_bins", F.sha2("edited", 256).alias("edited_sha256"),
                           fingerprints.packed_bins(F.col("edited")).alias("edited_bins"))
    return marked.select(
        "doc_id", "n_chars", "edited_sha256",
        fingerprints.as_hex(F.col("bins")).alias("fingerprint"),
        fingerprints.as_hex(F.col("edited_bins")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("bins"), F.col("edited_bins")).alias("near_edited"),
        fingerprints.likeness(F.col("bins"), F.col("next_bins")).alias("near_next"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document: the smallest ``doc_id`` it is linked to by chains of similar texts."""
    return dart_minhash.near_duplicate_classes(read_table(spark, tables_dir, "documents"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, with a check that they decode to the very same text."""
    return sentence_pieces.encode(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, positions and a digest of the personal data in every document."""
    return personal_data.span_report(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document from a network trained on the labelled four fifths."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.train_with_labels(documents, labels.where(~held_out))
    scored = quality.score(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= quality.KEEP_SCORE).cast("int").alias("predicted"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best BM25 matches, over all documents, of every hundredth document taken as a query."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return search.top_matches(documents, documents.where(F.col("doc_id") % 100 == 0))


def licence_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements in every document: family, probability and position of each confirmed paragraph."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return licences.scan(documents, licences.train(documents))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives that store equal payloads once, and report what the archives hold."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    folder = output_dir(spark, "warc", uuid.uuid4().hex)
    warc.write_archives(pages, folder)
    return warc.read_resolved(spark, folder)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled three quarters."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(documents.where(~held_out), "text", "lang")
    found = language.identify(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("closest").alias("lang_pred"), "score", "accepted")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampling probability and decision of every document so that the sample meets source, language and topic shares."""
    return mixing.sampling_plan(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "source", "lang", "topic", "tokens", "probability", "chosen")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a hidden Markov model trained on four fifths of them."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = hidden_markov.score(documents, hidden_markov.train(documents.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
