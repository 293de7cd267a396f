"""The text operators as jobs over a folder of tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millsense.llm import (
    chat,
    exact_dedup,
    html_text,
    language,
    licenses,
    mixing,
    near_dedup,
    packing,
    quality,
    toxicity,
    warc,
)
from millsense.llm.tables import new_folder, read_table


def _fold(folds: int) -> Column:
    """Fold of a document, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences that hold every word of ``documents``."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"))


def predict_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three folds of four; the fourth is marked held out."""
    documents = read_table(spark, tables_dir, "documents")
    model = language.learn_languages(documents.where(_fold(4) != 2))
    found = language.identify_languages(documents, model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "accepted")


def render_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every maximal conversation as chat-formatted text."""
    return chat.format_chats(read_table(spark, tables_dir, "conversations"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and keep-or-reject verdict of every document."""
    return quality.quality_rules(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of every web page."""
    return html_text.extract_pages(read_table(spark, tables_dir, "pages"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four folds of five; the fifth is marked held out."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(_fold(5) != 0)
    scored = toxicity.score_toxicity(documents, toxicity.learn_toxicity(documents, labels))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of equal texts of every document."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from every document."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def page_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence of every web page, its own or inherited from a directory above."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "pages"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page as the record that web archives hold of it, written and read back."""
    archives = warc.write_archives(read_table(spark, tables_dir, "pages"), new_folder(spark, "web-archives"))
    return warc.page_records(warc.read_archives(archives))
