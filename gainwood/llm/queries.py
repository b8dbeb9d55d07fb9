"""The corpus jobs over a folder of tables: each applies one operator to the whole table it is meant for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gainwood.llm import decontamination, language, line_dedup, manifest, packing, quality, search, secrets, sharding, simhash, token_files, toxicity
from gainwood.llm.tokens import vocabulary_file
from gainwood.session import output_dir
from gainwood.sources.tables import read_table

SHARDS = 24


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of at most 4096 tokens."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), vocabulary_file())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as compact token files, read them back and return a checksum of each document's ids."""
    path = output_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, vocabulary_file())
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document on 24 shards, and where it would lie on 25."""
    placed = sharding.shard_documents(read_table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the rest is marked as held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    found = language.predict_languages(docs, language.fit_language_model(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document: 0 toxic, 1 of low quality, 2 good; good ones are selected."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when((F.col("quality") == 1) & (F.col("toxic") == 0), 2)
    grades = read_table(spark, folder, "labels").select("doc_id", grade.alias("grade"))
    return quality.grade_documents(read_table(spark, folder, "documents"), grades, 3)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures and the quality verdict of every document."""
    grades = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("grade"))
    return quality.check_quality(read_table(spark, folder, "documents"), grades)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, by fixed patterns and by character models."""
    return secrets.find_secrets(read_table(spark, folder, "documents"))


def documents_with_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, in its order or another, with the item found."""
    return decontamination.benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For every document with lines, how many there are and which of them repeat another line of the corpus."""
    return line_dedup.repeated_lines(read_table(spark, folder, "documents"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Proof of every document in the corpus's hash tree, checked against a copy in which every fifth text lost its capitals."""
    docs = read_table(spark, folder, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    changed = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    rows = docs.select(
        "source", F.col("doc_id").alias("row_id"), manifest.row_digest(*map(F.col, fields), F.col("text")).alias("digest"),
        F.when(changed, manifest.row_digest(*map(F.col, fields), manifest.lower_ascii(F.col("text")))).alias("changed"))
    folded = manifest.folded(F.coalesce("changed", "digest"), F.col("path"))
    proved = manifest.manifest(rows).select(
        F.col("row_id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root",
        manifest.proof_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root"))
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for every benchmark item."""
    return search.best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; documents of the rest are marked as held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("grade"))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
