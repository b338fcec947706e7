"""Ready-made runs of the text operators over a folder of tables; each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.hard_negatives import mine_hard_negatives
from starhouse.llm.main_text import extract_main_text
from starhouse.llm.merkle import add_proofs, fold_proof, proof_digest, row_digest
from starhouse.llm.near_duplicates import near_duplicate_groups
from starhouse.llm.nearest import nearest_by_inner_product
from starhouse.llm.packing import pack_pieces, token_pieces
from starhouse.llm.pieces import encode_texts
from starhouse.llm.quality_model import fit_quality, score_quality
from starhouse.llm.sharding import assign_shards
from starhouse.llm.substrings import remove_repeated_passages
from starhouse.llm.token_matrices import pack_token_matrices
from starhouse.llm.toxicity import fit_toxicity, score_toxicity


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder, one Parquet file or a folder of them."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on the driver and all executors."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(of: int) -> Column:
    """A fixed fold of doc_id, 0 to `of` - 1, so that learning and testing never share a text."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words or more that occur twice."""
    found = remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"), window=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens go when all are packed into sequences of 2048."""
    pieces = token_pieces(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), capacity=2048)
    return pack_pieces(pieces, capacity=2048)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies by runs of four words."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), shingle=4)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; a quarter of the labels is held out for testing."""
    docs, held_out = read_table(spark, folder, "documents").select("doc_id", "text"), _fold(4) == 2
    model = fit_toxicity(docs, read_table(spark, folder, "labels"), usable=~held_out)
    score = F.col("toxicity")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.3).cast("int").alias("predicted"), F.size("toxic_passages").alias("n_passages")
    )


def token_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed rows of 2048 token ids."""
    return pack_token_matrices(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def _whole_vectors(spark: SparkSession, folder: str, scale: int) -> DataFrame:
    """All embeddings without a null or non-finite component, scaled and rounded down, as (id, label, vector)."""
    wide = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(wide, lambda x: F.floor(scale * x)).alias("vector")
    return read_table(spark, folder, "embeddings").filter(finite).select(F.col("vec_id").alias("id"), "label", whole)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches among all embeddings for every twentieth one, by whole-number inner product."""
    vectors = _whole_vectors(spark, folder, 64).drop("label")
    return nearest_by_inner_product(vectors, F.col("id") % 20 == 0, k=20).withColumnRenamed("id", "vec_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    text = F.col("main_text").alias("text")
    return extract_main_text(read_table(spark, folder, "pages")).select("page_id", "url", text, F.length("main_text").cast("long").alias("n_chars"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document; a fifth of the labels is held out for testing."""
    docs, held_out = read_table(spark, folder, "documents").select("doc_id", "text"), _fold(5) == 0
    model = fit_quality(docs, read_table(spark, folder, "labels"), usable=~held_out)
    score = F.col("quality")
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.3).cast("int").alias("predicted"))


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The ids of all documents, part by part, with their number and the checksum of the text that they decode to."""
    return encode_texts(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Three hard negatives for each of the five best positives of every fiftieth embedding.

    A seventh of the labels is moved on by one, so that close vectors with unlike labels exist."""
    label = F.when(F.col("id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(_whole_vectors(spark, folder, 256).withColumn("label", label), F.col("id") % 50 == 0)


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Digest, roots and proof of each document, and whether the proof still holds after every seventh one, by
    checksum of its id, had its n_chars changed."""
    docs, fields = read_table(spark, folder, "documents"), ("doc_id", "source", "lang", "n_chars", "text")
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    shown = [F.col(c) + 1 if c == "n_chars" else F.col(c) for c in fields]
    leaves = docs.select("doc_id", "lang", row_digest(*map(F.col, fields)).alias("leaf"), F.when(changed, row_digest(*shown)).alias("shown"))
    proven = add_proofs(leaves, "lang", "doc_id", "leaf").withColumn("folded_root", fold_proof(F.coalesce("shown", "leaf"), F.col("proof")))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty contiguous shards of all documents with nearly as many bytes of text each."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.select("doc_id", F.octet_length("text").alias("bytes"), F.crc32("text").alias("text_crc32"))
    return assign_shards(docs, F.col("bytes") + 16, 40).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
