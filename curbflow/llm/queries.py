"""Queries that run the corpus operators with default settings on tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.llm import byte_bpe
from curbflow.llm.language import fit_language_model
from curbflow.llm.line_dedup import deduplicate_lines
from curbflow.llm.minhash import MinHash
from curbflow.llm.near_dedup import near_duplicate_groups
from curbflow.llm.neighbours import nearest_neighbours
from curbflow.llm.packing import pack_documents
from curbflow.llm.quality import calibrate_quality_rules
from curbflow.llm.sharding import write_shards
from curbflow.llm.token_store import read_token_store, write_token_store
from curbflow.llm.tokens import to_little_endian_bytes
from curbflow.sources.workspace import new_temp_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings`` or ``conversations`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ids_crc32() -> Column:
    """Return the CRC32 checksum of a row's ``token_ids``."""
    return F.crc32(to_little_endian_bytes("token_ids")).alias("ids_crc32")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes rules calibrated per language."""
    docs = read_corpus_table(spark, data_dir, "documents")
    rules = calibrate_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    results = rules.verdicts(docs)
    return results.select(*leading_cols, *results.drop(*leading_cols).columns)


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to size-limited shards and return their shard assignments."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return write_shards(docs, output_dir or new_temp_path(spark, "shards")).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        "shard",
        "local_depth",
        "shard_bytes",
        "oversized",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose ``vec_id`` is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 50 == 0))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select("doc_id", byte_bpe.encode("text").alias("token_ids")).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(to_little_endian_bytes("token_ids"), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode("token_ids"), 256).alias("decoded_sha256"),
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a token store and read back each document's offset, token count and checksum."""
    path = output_dir or new_temp_path(spark, "tokens")
    write_token_store(read_corpus_table(spark, data_dir, "documents"), path)
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", ids_crc32()
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 4096-token sequences and return each chunk's placement."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "piece", "start", "length", ids_crc32(), "sequence_id", "offset"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using MinHash over two-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, MinHash(shingle_words=2))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return deduplicate_lines(read_corpus_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from model training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_language_model(docs.filter(~is_held_out))
    predicted = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.identify().alias("found")
    )
    return predicted.select("doc_id", "held_out", "found.*")
