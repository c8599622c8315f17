"""One job per operator: ``job(spark, tables_dir)`` applies it to a whole table.

The tables are Parquet folders or files: ``documents`` (doc_id, text, lang),
``embeddings`` (vec_id, embedding, label), ``pages`` (page_id, url, html) and
``benchmark`` (item_id, text).  The environment variable TOKENIZER_DIR names the
folder with the vocabulary files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airfall.llm.archives import read_archives, write_archives
from airfall.llm.decontamination import benchmark_hits
from airfall.llm.embedding_duplicates import near_duplicate_embeddings
from airfall.llm.fill_in_middle import fill_in_middle, restore_texts
from airfall.llm.language import fit_languages, held_out, identify_languages
from airfall.llm.near_duplicates import near_duplicates
from airfall.llm.nearest_neighbours import nearest_neighbours
from airfall.llm.packing import pack_documents
from airfall.llm.passages import repeated_passages
from airfall.llm.piece_counts import count_pieces
from airfall.llm.ranked_search import rank_documents
from airfall.llm.rendering import page_texts
from airfall.llm.token_files import id_checksums, read_token_files, write_token_files
from airfall.session import new_run_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out from training."""
    documents = _table(spark, tables_dir, "documents")
    model = fit_languages(documents.where(~held_out()))
    found = identify_languages(documents, model)
    return found.select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), F.col("language").alias("lang_pred"), "score", "languages", "shares"
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingle sets are 85 percent alike."""
    found = near_duplicates(_table(spark, tables_dir, "documents"), width=3, percent=85)
    return found.withColumnRenamed("id", "doc_id")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web archives of all pages, read back: one record per page, equal payloads stored once."""
    manifest = write_archives(_table(spark, tables_dir, "pages"), new_run_dir(spark, "page-archives"))
    return read_archives(spark, manifest).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that quote ten or more consecutive words of a benchmark text."""
    found = benchmark_hits(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    n_hit = F.size("hits").cast("long")
    return found.select(
        F.col("id").alias("doc_id"), "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "spans",
    )


def document_piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of unigram pieces of every document."""
    found = count_pieces(_table(spark, tables_dir, "documents"), _tokenizer("piece_bpe_32k.model"))
    return found.withColumnRenamed("id", "doc_id")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of all documents in compressed files, read back as lengths and checksums."""
    folder = new_run_dir(spark, "token-files")
    manifest = write_token_files(_table(spark, tables_dir, "documents"), folder, _tokenizer("word_bpe_49k.json"), end_id=2)
    found = read_token_files(spark, manifest, id_checksums, "id long, start long, n_tokens long, ids_crc32 long")
    return found.withColumnRenamed("id", "doc_id")


def page_visible_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of every page, with blocks, lists and tables laid out."""
    return page_texts(_table(spark, tables_dir, "pages")).withColumnRenamed("id", "page_id")


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 or more words that an earlier document has too."""
    found = repeated_passages(_table(spark, tables_dir, "documents"))
    return found.withColumnsRenamed({"id": "doc_id", "source": "source_doc_id"})


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as sequences of at most 2048 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"), end_id=0)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    found = near_duplicate_embeddings(_table(spark, tables_dir, "embeddings"))
    return found.withColumnRenamed("id", "vec_id")


def middle_filling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents rearranged for fill-in-the-middle training, as checksums of the new and the restored text."""
    found = restore_texts(fill_in_middle(_table(spark, tables_dir, "documents"), seed=7, share=100, spm_share=50))
    return found.select(
        F.col("id").alias("doc_id"), F.col("lines").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    embeddings = _table(spark, tables_dir, "embeddings")
    found = nearest_neighbours(embeddings, embeddings.where("vec_id % 100 = 0"), k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark text best."""
    found = rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), k=10)
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
