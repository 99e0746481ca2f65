"""Corpus jobs over a folder of Parquet tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import article_text, collocations, licenses, mixing, packing, phrases, quality_rules, simhash, suffix_dedup, token_files, toxicity, warc
from touchline.llm.common import scratch_folder, staged
from touchline.tables import read_table


def tokenizer_file(spark: SparkSession, name: str, folder: str | None = None) -> str:
    """The content of a tokenizer's JSON file, from the folder in TOKENIZER_DIR unless told otherwise."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages of 50 bytes and more that earlier documents hold are cut."""
    cut = suffix_dedup.cut_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and the smallest id among its near-duplicates."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether rules learned from labels keep it."""
    judged = quality_rules.judge_documents(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "labels"))
    return judged.drop("text")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read each one's place, size and checksum back."""
    path = scratch_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), tokenizer_file(spark, "word_bpe_49k.json"), path)
    rows = token_files.read_token_files(spark, path)
    rows = rows.select("place", "before", "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    return token_files.with_starts(staged(rows, "token-rows")).select("doc_id", "start", "n_tokens", "ids_crc32")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packed_pieces(spark, read_table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The pieces of the given documents with a checksum of their ids, packed."""
    pieces = packing.encoded_pieces(docs, tokenizer_file(spark, "byte_bpe_50k.json")).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(staged(pieces, "pieces"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, equal payloads once, and list the records that the archives hold."""
    path = scratch_folder(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def edit_resistance(spark: SparkSession, folder: str) -> DataFrame:
    """How well each document's fingerprint survives an edit, and sets it apart from another document."""
    rows = phrases.compare_with_edits(read_table(spark, folder, "documents"))
    digests = [F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256")]
    return rows.select("doc_id", *digests, "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    rows = article_text.extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return rows.withColumn("n_chars", F.length("text").cast("long"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents."""
    return licenses.find_licenses(read_table(spark, folder, "documents"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to be toxic, learned from two thirds of the labels.

    The other third (``held_out``) is left for measuring how well the scores hold.
    """
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    scored = toxicity.score_toxicity(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
