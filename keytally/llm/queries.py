"""The corpus operators applied to whole stored tables: functions of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.llm.decontamination import find_contamination
from keytally.llm.exact_dedup import exact_duplicates
from keytally.llm.language_model import fit_language_model, score_texts
from keytally.llm.main_text import extract_main_text, fit_blocks
from keytally.llm.near_duplicates import near_duplicate_groups
from keytally.llm.pieces import encode_pieces
from keytally.llm.quality import fit_quality, quality_features, score_quality
from keytally.llm.repeated_spans import remove_repeated_spans
from keytally.llm.toxicity import fit_toxicity, score_toxicity
from keytally.llm.url_rules import ALLOW, BLOCK, SPAM_WORDS, judge_urls, site_rule, word_rule
from keytally.llm.vector_clusters import cluster_vectors
from keytally.llm.warc import read_warc, write_warc
from keytally.session import new_folder
from keytally.sources.tables import read_table


def fold(folds: int):
    """A document's fold, by which rows are held out of training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; one fold in five is held out of the labels."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    classifier = fit_toxicity(documents.where(fold(5) != 0).join(labels, "doc_id"))
    return score_toxicity(documents, classifier).select(
        "doc_id",
        (fold(5) == 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's overlap with the benchmark; a twentieth of its words is too much."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_contamination(documents, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hit_items"), 256).alias("items_sha256"),
        F.expr("n_hit > 0 and 20 * n_hit >= n_words").alias("contaminated"),
        "hit_places",
    )


def exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's equal texts and which of them stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of similar texts."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def piece_model() -> str:
    """The byte-pair model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as piece ids, and the text that they decode to."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = encode_pieces(documents, piece_model(), decode=True)
    return decoded.select(
        "doc_id",
        F.size("piece_ids").alias("n_pieces"),
        "piece_ids",
        "decoded",
        F.col("decoded").eqNullSafe(F.coalesce("text", F.lit(""))).alias("exact"),
    )


#: Which sites the crawl keeps; everything else is judged by its words.
SITE_RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)


def url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    rules = [site_rule(*rule) for rule in SITE_RULES] + [word_rule(BLOCK, word) for word in SPAM_WORDS]
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict", "url")


def repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that repeat anywhere."""
    kept = remove_repeated_spans(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document; one fold in five is held out of training."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_language_model(documents, learned=fold(5) != 1)
    return score_texts(None, model).select(
        "doc_id",
        (fold(5) == 1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    found = extract_main_text(pages, fit_blocks(spark))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the quality of every document; one fold in five is held out of the labels."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label")).where(fold(5) != 0)
    features = quality_features(documents, labels)
    return score_quality(features, fit_quality(features)).select(
        "doc_id",
        (fold(5) == 0).alias("held_out"),
        "quality",
        (F.col("quality") >= 0.5).alias("kept"),
        "text_quality",
        "other_quality",
    )


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's nearest centroid of 40, and how tight its cluster is."""
    found = cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.select(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )


def web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as it comes back from an archive, where pages with equal content are stored once."""
    folder = new_folder(spark, "warc")
    write_warc(read_table(spark, tables_dir, "pages"), folder)

    def page(column: str) -> Column:
        return F.nullif(F.regexp_extract(column, "<urn:page:(.*)>", 1), F.lit("")).cast("long")

    return read_warc(spark, folder, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "target_uri"
    )
