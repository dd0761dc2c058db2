"""Corpus jobs over a folder of tables: each applies one operator to a whole table and reports per row.

Vocabulary files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from riskspark.llm import alignment, balanced_packing, contamination, language, masked_model, near_copies, packing, quality, repeats, token_files, toxicity, url_rules
from riskspark.session import new_folder
from riskspark.sources.tables import table_path

#: host, start of the path, verdict
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
#: Tokens of a training sequence, and the id that ends each document.
SEQUENCE_TOKENS, END_ID = 1024, 2
#: Tokens of a sequence whose cost is balanced.
BALANCED_TOKENS = 4096
#: Words of a fingerprint's shingle, and the most bits in which linked fingerprints differ.
SHINGLE_WORDS, MAX_BITS = 3, 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, longest fitting rule and verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pseudo-log-likelihood under a network trained on all documents."""
    docs = _table(spark, folder, "documents")
    return masked_model.score_texts(docs, masked_model.fit_masked_model(docs))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Every token piece of ``docs`` with its checksum and its place in a training sequence."""
    pieces = packing.cut_documents(docs, _vocabulary("byte_bpe_50k.json"), END_ID, SEQUENCE_TOKENS)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), SEQUENCE_TOKENS)


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(_table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word, symbol and repetition counts, and whether it is kept."""
    return quality.judge_documents(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_lines", "removed_words")


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal, and the smallest id in its group of near-copies."""
    groups = near_copies.near_copy_groups(_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; a quarter of the documents is held out from learning."""
    docs = _table(spark, folder, "documents")
    held_out = language.fold(F.col("doc_id"), 4) == 2
    found = language.identify_languages(docs, language.learn_dictionaries(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "certain")


def write_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files, and what the files hold of each."""
    path = new_folder(spark, "token-files")
    parts = token_files.write_token_files(_table(spark, folder, "documents"), path, _vocabulary("word_bpe_49k.json"), END_ID)
    return token_files.read_token_files(spark, path, parts).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; a fifth of the documents is held out from learning."""
    docs, labels = _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels")
    held_out = language.fold(F.col("doc_id"), 5) == 0
    learned = labels.where(~held_out & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs.join(learned, "doc_id")))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words inside benchmark passages, and the benchmark items that it holds."""
    found = contamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hits").cast("bigint").alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
                        F.size("near_items").cast("bigint").alias("n_near_items"))


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier documents, and a digest of the rest."""
    cut = repeats.remove_repeats(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def balance_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into full sequences of about equal training cost."""
    pieces = balanced_packing.pack_by_cost(_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"), END_ID, BALANCED_TOKENS)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How every document's tokens correspond between a byte-level and a word-piece vocabulary."""
    found, _ = alignment.align_tokens(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"), _vocabulary("piece_bpe_32k.model"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
