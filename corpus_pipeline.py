"""From raw documents to packed training sequences, in stages that can each be rerun.

Every stage reads what the one before it kept and writes its result as a table. Toxic
documents go, boilerplate lines are cut, one document of each group of near duplicates
stays, passages that an earlier document holds are cut, and what is left is packed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import line_dedup, ngram_join, packing, substring_dedup, toxicity
from marketlens.llm.tables import keeps_columns, read_table, stored, training_labels

TOXIC = 0.5


def with_text(docs: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """``columns`` of the documents with another text, ``n_chars`` following where it changed."""
    changed = docs.withColumn("_new", text)
    if "n_chars" in columns:
        length = F.length("_new").cast(docs.schema["n_chars"].dataType)
        changed = changed.withColumn("n_chars", F.when(F.col("_new").eqNullSafe(F.col("text")), F.col("n_chars"))
                                     .otherwise(length))
    return changed.withColumn("text", F.col("_new")).select(*columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, taught on the labelled ones, doesn't reject."""
    model = toxicity.fit_toxicity(docs, training_labels(read_table(spark, sf_dir, "labels"), "toxic"))
    return docs.filter(toxicity.toxicity("text", model) < TOXIC)


@keeps_columns
def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that recur across their source."""
    cleaned = line_dedup.drop_boilerplate(docs.withColumn("_original", F.col("text")))
    return with_text(cleaned.withColumns({"_cleaned": F.col("text"), "text": F.col("_original")}),
                     F.col("_cleaned"), docs.columns)


@keeps_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group; of rows with one id and text, one stays.

    Different texts with one id are documents of their own.
    """
    grouped = ngram_join.similar_components(docs)
    once = grouped.filter("component_id is null or leads_component").withColumn("_text", F.xxhash64("text"))
    known = once.filter("doc_id is not null").dropDuplicates(["doc_id", "_text"])
    return known.unionByName(once.filter("doc_id is null")).select(*docs.columns)


@keeps_columns
def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier one holds.

    A document with nothing left goes; one that loses nothing keeps its text as it is.
    """
    kept = substring_dedup.drop_repeats(docs).filter("n_removed = 0 or n_removed < n_words")
    return with_text(kept, F.when(F.col("n_removed") > 0, F.col("kept_words")).otherwise(F.col("text")), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents' tokens in training sequences."""
    return packing.pack(stored(packing.token_pieces(docs), "pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's table is written before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
