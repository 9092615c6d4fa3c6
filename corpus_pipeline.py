"""From raw documents to token files: the stages that prepare a training corpus.

Each stage gets the documents that the one before it kept, and the folder with
the other tables. Every stage's result is written before the next one starts,
so a failed run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ioclake.llm import decontaminate, jaccard, language, mixing, tokenstore
from ioclake.llm.storage import written

LEAST_SHARE = 0.5  # of a document's text that must be in known languages


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are written mainly in known languages, one or several."""
    model = language.train(docs.where(~language.held_out(docs["doc_id"])))
    found = language.identify(docs, model)
    return found.where((found["lang_pred"] != language.UNDETERMINED) & (found["confidence"] >= LEAST_SHARE)).select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return jaccard.keep_one_of_each(docs)


def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a test item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by the target weights; one taken in several epochs comes back as often."""
    return mixing.mix(docs).select("row.*")


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents into a token store and return what it holds."""
    return tokenstore.encode_documents(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_test_items),
    ("mixing", mixed_to_targets),
    ("token files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the folder's documents; returns the summary of the token store."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
