"""Documents made ready for training: five stages, each of which works on what the last one left.

Toxic documents go, one of each group of near duplicates stays, passages that an earlier document
has are cut, personal data is replaced, and what is left is packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecard.llm import packing, queries, repeats, simhash, surrogates, toxicity
from scorecard.llm.tables import read, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below one half, by a model trained on all labelled ones."""
    model = toxicity.train(docs, read(spark, sf_dir, "labels"), F.lit(False))
    return toxicity.add_scores(docs, model, into="_toxic").where(F.col("_toxic") < 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group."""
    return simhash.keep_one(docs, words=3, radius=3)


def _counted(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with the length of the new texts where there is a column for it."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(*columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the runs of 13 words that a document with a smaller id has."""
    return _counted(repeats.cut_repeats(docs, size=13, layout=True), docs.columns)


def replace_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with surrogates for personal data."""
    return _counted(surrogates.replace_personal_data(docs, queries.surrogate_key(spark)), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each piece of a document, and where they stand in the sequences."""
    pieces = packing.token_pieces(docs, queries.vocabulary("byte_bpe_50k.json"), queries.END, queries.SEQUENCE)
    return packing.pack(pieces, queries.SEQUENCE)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", replace_private),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; what each one leaves is written and read again."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
