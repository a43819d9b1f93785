"""From raw documents to training sequences.

Toxic documents go, then exact copies, then all but one of each group of similar
documents; benchmark passages are cut out, and what is left is packed.  Each
stage works on what the one before has kept, read back from the shared folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from recordsync.llm import decontaminate, exact_dedup, packing, similarity_join, toxicity
from recordsync.llm.tables import corpus_table, stored


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model scores below one half."""
    return toxicity.without_toxic(docs, toxicity.corpus_model(spark, root))


def without_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.without_copies(docs)


def without_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of similar texts."""
    return similarity_join.without_similar(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontaminate.without_benchmark(docs, decontaminate.load_benchmark(corpus_table(spark, root, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every piece of the documents with its place in a training sequence."""
    return packing.packed_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("similar documents", without_similar),
    ("benchmark passages", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """All stages over the documents below ``root``.

    The result says where in which sequence each piece of a document lies.  What each
    stage kept is written below ``folder`` under the stage's name, with dashes for
    blanks: the texts that the pieces refer to are those of ``benchmark-passages``.
    Without ``folder``, the stages lie in new folders of the shared working folder.
    """
    docs = corpus_table(spark, root, "documents")
    for name, stage in STAGES:
        name = name.replace(" ", "-")
        kept = stage(spark, docs, root)
        if folder is None:
            docs = stored(kept, name)
        else:
            kept.write.parquet(f"{folder.rstrip('/')}/{name}")
            docs = spark.read.schema(kept.schema).parquet(f"{folder.rstrip('/')}/{name}")
    return docs
