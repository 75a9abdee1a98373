"""Jobs over the text tables: each takes a session and a data folder and returns one row per document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrank.llm import (extraction, fill_middle, licenses, mixing, packing, rules, sharding, similar, substrings, token_counts,
                         toxicity)
from skyrank.sources.tables import read_table

SHARDS = 24
CONTEXT = 1024


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard, the place in it and the shard after growing by one, of every document."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, data_dir).select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                                             F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    return sharding.assign_shards(rows, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing passages of earlier documents leaves of every document."""
    kept = substrings.remove_repeated_passages(documents(spark, data_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of documents that every document belongs to by chains of similar texts."""
    return similar.similar_documents(documents(spark, data_dir))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, repeated or left out so that small sources get more weight, in random order."""
    docs = documents(spark, data_dir)
    return mixing.mix_sources(docs, mixing.tempered_weights(docs))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequence and offset of every piece of every tokenised document."""
    return packing.pack(packing.token_pieces(documents(spark, data_dir))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the latest policy for every document."""
    ledger = rules.rule_ledger(documents(spark, data_dir).select("doc_id", "text"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~rules.passes("base")).alias("base_failed"), rules.passes().alias("kept"), "failed")


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence that a document states, and where."""
    return licenses.scan_licenses(documents(spark, data_dir))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learnt from four fifths of the labels; the rest is held out."""
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5, F.lit(0))
    labels = read_table(spark, data_dir, "labels").where(fold != 0).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score_toxicity(documents(spark, data_dir), labels, fold == 1)
    return scored.select("doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = extraction.extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def middle_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged for training to fill in its middle, and what comes of turning that back."""
    texts = fill_middle.fill_in_middle(documents(spark, data_dir).select("doc_id", "text"))
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(fill_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and token count of every document, and whether it exceeds ``CONTEXT`` tokens."""
    counts = token_counts.count_tokens(documents(spark, data_dir), "$TOKENIZER_DIR/byte_bpe_50k.tiktoken")
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT)
