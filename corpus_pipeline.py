"""Prepare a document corpus for training: five stages, each stored before the next one reads it.

    spark-submit --py-files grantscope.zip corpus_pipeline.py DATA_DIR

Every stage takes ``(spark, docs, data_dir)``, works on all documents that the stage before kept and
returns the columns of ``documents``; the last returns a row of token digests per document.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.llm import jobs, language
from grantscope.llm.decontamination import contamination
from grantscope.llm.secrets import redact, secrets
from grantscope.llm.simhash import near_duplicate_documents
from grantscope.session import stored
from grantscope.sources.tables import read_table


def _keep(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose ids are in ``kept``, one row for each id; rows without an id go."""
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts in no language: null, or without a letter.

    Where no document names its language, none can be learned, and every text with a letter stays.
    """
    model = language.train(docs)
    if not model.languages:
        return _keep(docs, docs.where(F.col("text").rlike(r"\p{L}")))
    return _keep(docs, language.identify(docs, model).where(F.col("lang_pred") != language.UNKNOWN))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return _keep(docs, near_duplicate_documents(docs).where("doc_id = component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages in more than passing."""
    found = contamination(docs, read_table(spark, data_dir, "benchmark"))
    return _keep(docs, found.where("NOT contaminated"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask live credentials; examples that many owners share stay readable."""
    masked = redact(docs, secrets(docs))
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every text to token ids and check them by decoding; returns the digests."""
    return jobs.token_digests(docs, jobs.tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret masking", mask_secrets),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``, storing the result of each."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).show()
