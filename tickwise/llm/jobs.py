"""Corpus jobs ``job(spark, root)`` over the tables in a folder of ``<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.archives import archive_folder, read_archives, write_archives
from tickwise.llm.chat import format_chats
from tickwise.llm.exact_duplicates import exact_duplicates
from tickwise.llm.fingerprints import fingerprint_documents
from tickwise.llm.languages import fit_languages, identify_languages
from tickwise.llm.mixing import mix_sources
from tickwise.llm.near_duplicates import near_duplicates
from tickwise.llm.packing import pack_documents
from tickwise.llm.token_counts import count_tokens
from tickwise.llm.token_files import read_token_files, token_checksums, write_token_files
from tickwise.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from tickwise.session import work_folder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """The part of the documents that a doc_id belongs to, for tests on documents that a model hasn't seen."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def mix_by_weight(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mixture of all sources takes, and from which slot of its schedule on."""
    _, documents = mix_sources(_table(spark, root, "documents"))
    return documents.select("doc_id", "size", "source_size", "target", "taken", "first_slot", "source")


def drop_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For each document the one that stays of those with its text."""
    return exact_duplicates(_table(spark, root, "documents"))


def drop_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For each document its group of near duplicates, by shingles of two words."""
    return near_duplicates(_table(spark, root, "documents"), words=2)


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each tokenised document lies in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, root, "documents"), vocabulary_path())


def score_toxic(spark: SparkSession, root: str) -> DataFrame:
    """How toxic each document is; a quarter of the labels is held out."""
    docs = _table(spark, root, "documents")
    model = fit_toxicity(docs, _table(spark, root, "labels").filter(_fold(4) != 2))
    return score_toxicity(docs, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def name_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language; a fifth of the known languages is held out."""
    docs = _table(spark, root, "documents")
    model = fit_languages(docs.filter(_fold(5) != 0))
    return identify_languages(docs, model).select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def fingerprint_texts(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint, and how much of it stays when half of the text is replaced."""
    return fingerprint_documents(_table(spark, root, "documents"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to archives and list the records that the archives hold."""
    report = write_archives(_table(spark, root, "pages"), archive_folder(spark))
    return read_archives(report).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def render_chats(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation as legal turns, with their text as a model is trained on it."""
    return format_chats(_table(spark, root, "conversations"))


def count_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How many words and unigram tokens each document has."""
    return count_tokens(_table(spark, root, "documents"), vocabulary_path("piece_bpe_32k.model"))


def store_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids to ORC files, and list where the files hold each document."""
    path = work_folder(spark, "tokens")
    write_token_files(_table(spark, root, "documents"), path, vocabulary_path("word_bpe_49k.json"))
    return token_checksums(read_token_files(spark, path))
