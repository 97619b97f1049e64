"""Clean a document table and encode it for training.

Five stages run in order: toxic documents go, then exact copies, near copies and documents
that hold benchmark passages; what is left is encoded as pieces. Each stage works on all
that the one before it kept, and returns the columns of ``documents``; the last one adds its
results to them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.llm.decontamination import find_contamination
from keytally.llm.exact_dedup import exact_duplicates
from keytally.llm.near_duplicates import near_duplicate_groups
from keytally.llm.pieces import encode_pieces
from keytally.llm.queries import piece_model
from keytally.llm.storage import stored
from keytally.llm.toxicity import fit_toxicity, score_toxicity
from keytally.operators.joins import join_checked_small
from keytally.sources.tables import read_table


def _rows_where(docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: str, own: tuple[str, ...]) -> DataFrame:
    """The rows of ``docs`` for which an operator's result meets a condition, unchanged.

    The operator adds columns named ``own``; columns of ``docs`` with these names are kept apart.
    """
    apart = {name: f"kept apart {name}" for name in docs.columns if name in own}
    found = operator(docs.withColumnsRenamed(apart)).where(condition)
    return found.select(*[F.col(f"`{apart.get(name, name)}`").alias(name) for name in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on all labels, scores below 0.5."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    classifier = fit_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    return _rows_where(docs, lambda rows: score_toxicity(rows, classifier), "toxicity < 0.5", ("toxicity",))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts; rows with equal ids and texts stay once.

    A document without ``doc_id`` can't be told from others without one, so it always stays.
    """
    found = stored(exact_duplicates(docs).select("doc_id", "kept"))
    rest = docs.join(found.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    repeated = found.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return rest
    once = join_checked_small(rest, repeated, on="doc_id", how="left_semi").dropDuplicates(["doc_id", "text"])
    return join_checked_small(rest, repeated, on="doc_id", how="left_anti").select(docs.columns).unionByName(once)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least ``doc_id`` of each group of similar texts."""
    dropped = near_duplicate_groups(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with less than a twentieth of their words in benchmark passages."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    own = ("n_words", "n_hit", "hit_items", "hit_places")
    return _rows_where(docs, lambda rows: find_contamination(rows, benchmark), "n_hit = 0 or 20 * n_hit < n_words", own)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their ``piece_ids``, and whether these decode to the text again."""
    decoded = encode_pieces(docs, piece_model(), decode=True)
    exact = F.col("decoded").eqNullSafe(F.coalesce("text", F.lit("")))
    return decoded.withColumn("decodes_exactly", exact).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored ``documents``; what each one keeps is written once."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
