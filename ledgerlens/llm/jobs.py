"""Ready-to-run corpus jobs: each reads its whole table below ``tables_dir`` and returns one result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.clustering import cluster_vectors
from ledgerlens.llm.code_search import binary_code, nearest_codes
from ledgerlens.llm.fill_in_middle import fill_in_middle, original_text
from ledgerlens.llm.line_templates import drop_template_lines
from ledgerlens.llm.mixing import mix_sources
from ledgerlens.llm.nearest_vectors import nearest_vectors
from ledgerlens.llm.packing import cut_documents, pack_pieces
from ledgerlens.llm.repeated_passages import remove_repeated_passages
from ledgerlens.llm.secrets import scan_secrets
from ledgerlens.llm.shingle_join import link_documents
from ledgerlens.llm.tables import shared_path, stored
from ledgerlens.llm.token_files import id_checksums, read_token_files, write_token_files
from ledgerlens.llm.toxicity import fit_toxicity, weigh_documents
from ledgerlens.llm.vector_join import link_vectors
from ledgerlens.sources.tables import read_table

BASE_KINDS = ("assign", "access", "hex")


def tokenizer_file() -> str:
    """The word-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in training sequences of 2048 ids."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    pieces = id_checksums(cut_documents(docs, tokenizer_file(), end_id=1)).withColumnRenamed("n_tokens", "length")
    return pack_pieces(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labels is held out to judge it."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    labels = read_table(spark, tables_dir, "labels", "doc_id", "toxic")
    fifth = F.crc32(F.col("doc_id").cast("string")) % 5
    model = fit_toxicity(docs, labels, F.when(fifth > 0, fifth == 4))
    return weigh_documents(docs, model, "doc_id").select(
        "doc_id", (fifth == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def boilerplate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return drop_template_lines(read_table(spark, tables_dir, "documents", "doc_id", "text"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix with weights 5, 2 and 1 takes from every document."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, by three-word shingles at 0.9."""
    return link_documents(read_table(spark, tables_dir, "documents", "doc_id", "text"), shingle=3, percent=90)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-equal embeddings of one label that each vector belongs to."""
    return link_vectors(read_table(spark, tables_dir, "embeddings", "vec_id", "embedding", "label"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once passages of 35 words that occur elsewhere too are removed."""
    cleaned = remove_repeated_passages(read_table(spark, tables_dir, "documents", "doc_id", "text"), window=35)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other embeddings, by binary code, of every vector whose id is divisible by 20."""
    vectors = read_table(spark, tables_dir, "embeddings", "vec_id", "embedding")
    codes = stored(vectors.select(F.col("vec_id").alias("id"), binary_code(F.col("embedding")).alias("code")), "codes")
    return nearest_codes(codes, codes.where("id % 20 = 0"), k=10)


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token ids to ORC files, and describe them from what the files hold."""
    path = shared_path(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents", "doc_id", "text"), path, tokenizer_file(), end_id=2)
    return id_checksums(read_token_files(spark, path)).select("doc_id", "start", "n_tokens", "ids_crc32")


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the pattern finds, and all spans."""
    found = scan_secrets(read_table(spark, tables_dir, "documents", "doc_id", "text", "source"))

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))

    def number(kind):
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda x: x["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(number, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest of 40 centroids for every embedding, after five rounds of moving them."""
    return cluster_vectors(read_table(spark, tables_dir, "embeddings", "vec_id", "embedding"))


def middle_filling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document is cut for fill-in-the-middle training, with digests of the new text and of the one rebuilt from it."""
    cut = fill_in_middle(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("text"), F.col("form")), 256).alias("restored_sha256"),
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other embeddings, by Euclidean distance, of every vector whose id is divisible by 100."""
    vectors = read_table(spark, tables_dir, "embeddings", "vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"), k=10)
