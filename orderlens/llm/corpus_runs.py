"""The corpus operators applied to a folder of tables: ``name(spark, tables_dir) -> DataFrame``.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding, label) and ``benchmark``
(item_id, text) as Parquet tables. Models learn from some folds of the documents and mark the
other rows ``held_out``, so their quality can be measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (
    decontamination,
    embedding_dedup,
    html_text,
    language_id,
    line_dedup,
    lm_scoring,
    simhash_dedup,
    source_mixing,
    substring_dedup,
    toxicity,
    url_filter,
    vector_codes,
)
from orderlens.llm.common import fold
from orderlens.llm.url_filter import Rule

TOXIC_FROM = 0.7
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
#: Words in host names of sites that sell pills, bets or adult content, serve adverts or farm links.
UNWANTED_HOST = (
    r"(?:^|[.-])(?:ads?|adserver|adult|bets?|casino|doubleclick|gambling|linkfarm|pills?|poker|porn"
    r"|sex|spam|tracker|viagra|xxx)(?:[.-]|$)"
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.7) of every document."""
    docs = _table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = toxicity.fit_toxicity(docs, _table(spark, tables_dir, "labels"), ~held_out)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """vec_id, n_links, component_id and kept of every vector."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """page_id, url, text and n_chars of every page."""
    return html_text.extract_text(_table(spark, tables_dir, "pages"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, held_out, lang_pred, score and rejected of every document."""
    docs = _table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = language_id.fit_languages(docs, ~held_out)
    return language_id.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """page_id, host, path, rule and verdict of every page; hosts named after unwanted trades are
    listed."""
    pages = _table(spark, tables_dir, "pages")
    return url_filter.judge_urls(pages, URL_RULES, F.col("host").rlike(UNWANTED_HOST))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, held_out, token counts, base_score and score of every document."""
    docs = _table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 7) == 2
    return lm_scoring.score_texts(docs, ~held_out).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, item_id, start_word, n_words and similarity of benchmark items in documents."""
    return decontamination.find_benchmark_passages(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    ).drop("text_hash")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents repeated so that all sources have equal shares, shuffled."""
    docs = _table(spark, tables_dir, "documents")
    return source_mixing.mix_sources(docs, source_mixing.equal_weights(docs))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document."""
    return simhash_dedup.near_duplicates(_table(spark, tables_dir, "documents")).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without passages that occur earlier, and chunks_removed."""
    return line_dedup.without_repeated_passages(_table(spark, tables_dir, "documents"))


def documents_without_repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, n_words, n_removed and kept_sha256 (of the words left) of every document."""
    docs = substring_dedup.without_repeated_sequences(_table(spark, tables_dir, "documents"))
    kept = F.sha2(F.coalesce("text", F.lit("")), 256)
    return docs.select("doc_id", "n_words", "n_removed", kept.alias("kept_sha256"))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """vec_id, code, error, label_error and codebooks_sha256 of every usable vector."""
    vectors = _table(spark, tables_dir, "embeddings")
    codebooks = vector_codes.fit_codebooks(vectors)
    return vector_codes.encode_vectors(vectors, codebooks).select(
        "vec_id",
        "code",
        "error",
        "label_error",
        F.lit(vector_codes.codebooks_digest(codebooks)).alias("codebooks_sha256"),
    )
