"""The operators applied to whole tables with production settings, one function of (spark, folder) each.

Tokenizer files are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.llm import (
    byte_pairs,
    decontaminate,
    filter_orders,
    lines,
    packing,
    prefix_tree,
    quality,
    rules,
    simhash,
    substrings,
    tokens,
    warc,
)
from retailmart.session import new_work_dir
from retailmart.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """The text of one of the tokenizer files."""
    return tokens.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], name))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHashes over three-word shingles are linked by two or fewer bits."""
    return simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle=3, max_distance=2)


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without later copies of passages, wherever in a text they begin."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return substrings.delete_repeated_passages(docs)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without later copies of line runs of 50 words or more."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return lines.delete_repeated_runs(docs, min_words=50)


def wanted_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of documents worth training on: of good quality and not toxic."""
    labels = read_table(spark, tables_dir, "labels")
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int").alias("wanted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality from its text and its site, with the verdict; a source is a host, a language a path."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "lang", "text")
    return quality.score(docs, quality.fit_on_sample(docs, wanted_labels(spark, tables_dir)))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, counted through a fresh cache: each distinct text is encoded once."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", F.octet_length(text).cast("long").alias("n_bytes"))
    counted = tokens.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), new_work_dir(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, in windows of ten words."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"))
    items = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        "hit_spans")


def indexed_pages(records: DataFrame) -> DataFrame:
    """Each archived page's payload and the page its revisit refers to.

    Size and digest are those of the payload that was read; a revisit has those of the response it refers to.
    """
    page = F.regexp_extract("record_id", r"(-?\d+)>$", 1).try_cast("long")
    refers_to = F.regexp_extract("refers_to", r"(-?\d+)>$", 1).try_cast("long")
    found = records.select(page.alias("page_id"), "payload_bytes", "payload_digest", "declared_digest", "record_type",
                           refers_to.alias("refers_to"))
    full = (found.where("record_type = 'response'")
            .groupBy(F.col("declared_digest").alias("_declared"), F.col("page_id").alias("_page"))
            .agg(F.max("payload_bytes").alias("_bytes"), F.max("payload_digest").alias("_digest")))
    referred = (F.col("declared_digest") == F.col("_declared")) & (F.col("refers_to") == F.col("_page"))
    digest = F.when(F.col("record_type") == "revisit", F.col("_digest")).otherwise(F.col("payload_digest"))
    return (found.join(full, referred, "left")
            .select("page_id", F.coalesce("_bytes", "payload_bytes").alias("payload_bytes"),
                    digest.alias("payload_digest"), "record_type", "refers_to"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written as WARC archives and read back: each page's payload and the page its revisit refers to."""
    folder = new_work_dir(spark, "archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    return indexed_pages(warc.read_archives(spark, folder))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in packed sequences of at most 2,048 tokens."""
    packed = packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def documents_by_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's rule measures and the verdict on it and its host."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return rules.apply_rules(docs).select("doc_id", *rules.MEASURES, "base_failed", "kept", "host_failure_rate")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five document filters remove from each source in each of their 120 orders, and what good is lost."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.col("source").alias("part"), "text")
    labels = read_table(spark, tables_dir, "labels").where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    masks = filter_orders.document_masks(docs).join(labels, "doc_id", "left")
    return filter_orders.count_removals(masks, weights=("good", "toxic"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as byte-pair token ids, digested, and the digest of what the ids decode to."""
    definition = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decode = byte_pairs.decoder(definition)
    # Each id as a number and a comma, filled up with zero bytes that are taken out again.
    listed = np.array([f"{i}," for i in range(byte_pairs.encoder(definition).size)], dtype="S")

    # One function for all digests: Spark would encode the texts again for each function that takes their ids.
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(column: pd.Series) -> pd.DataFrame:
        numbers = (listed[np.frombuffer(ids, "<u4")].tobytes().translate(None, b"\0")[:-1] for ids in column)
        return pd.DataFrame({
            "n_tokens": column.map(len) // 4,
            "ids_sha256": [hashlib.sha256(text).hexdigest() for text in numbers],
            "decoded_sha256": [hashlib.sha256(text).hexdigest() for text in decode(column)],
        })

    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", digests(byte_pairs.encode_texts("text", definition)).alias("of")).select("doc_id", "of.*")


def conversation_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes of :func:`prefix_tree.prefix_tree`, with a digest of the conversations that end at each."""
    tree, ends = prefix_tree.prefix_tree(turns, conversations)
    nobody = F.sha2(F.lit(""), 256)
    return tree.join(prefix_tree.end_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_words").alias("saved_tokens"), F.coalesce("ends_sha256", nobody).alias("ends_sha256"))
