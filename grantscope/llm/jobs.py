"""One function per job over the stored tables: each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.llm import byte_bpe, language, quality, quality_rules
from grantscope.llm.chat import perspectives
from grantscope.llm.decontamination import contamination
from grantscope.llm.embeddings import near_duplicate_vectors
from grantscope.llm.personal_data import KINDS, personal_data
from grantscope.llm.secrets import RULES, secrets
from grantscope.llm.simhash import near_duplicate_documents
from grantscope.llm.token_files import read_token_files, write_token_files
from grantscope.llm.whitening import whiten
from grantscope.session import run_folder, stored
from grantscope.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate vectors within each label."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate documents, with fingerprints as 16 hexadecimal digits."""
    found = near_duplicate_documents(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def _listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: plain identifiers counted, and all spans, disguised ones too."""
    found = personal_data(read_table(spark, data_dir, "documents"))
    rank = F.create_map(*(F.lit(x) for i, kind in enumerate(KINDS) for x in (kind, i)))
    key = lambda s: F.struct(s["start"], rank[s["kind"]].alias("rank"), s["end"], s["kind"])
    both = F.array_sort(F.transform(F.concat("plain", "disguised"), key))
    return found.select(
        "doc_id",
        *(_count("plain", kind) for kind in KINDS),
        F.sha2(_listed(F.col("plain")), 256).alias("base_sha256"),
        _listed(both).alias("spans"),
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return the digests of both."""
    docs = read_table(spark, data_dir, "documents")
    return token_digests(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


def token_digests(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Encode ``docs(doc_id, text)``, store the ids, and decode what was stored.

    In one pass, every task would keep two Python workers busy, each with a vocabulary and words of its own.
    """
    ids = stored(byte_bpe.encode(docs, vocabulary), "token-ids")
    tokens = byte_bpe.decode(ids, vocabulary)
    return tokens.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials per document, with the number of live ones among all spans."""
    found = secrets(read_table(spark, data_dir, "documents"))
    kinds = [rule.kind for rule in RULES]
    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc_id",
        *(_count("spans", kind) for kind in kinds),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages per document, with the digest of the items they come from."""
    found = contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def graded_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document: 0 toxic, 1 of low quality, 2 good, learned from labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    labels = read_table(spark, data_dir, "labels").select("doc_id", grade.alias("grade"))
    return quality.grade(docs, quality.train(docs.join(labels, "doc_id")))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to files and return each one's place and checksum from them."""
    path = run_folder(spark, "token-files")
    definition = tokenizer_file("word_bpe_49k.json").decode()
    write_token_files(read_table(spark, data_dir, "documents"), path, definition)
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned without the fifth of them that is held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = language.identify(docs, language.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation, rendered once for each participant."""
    return perspectives(read_table(spark, data_dir, "conversations"))


def quality_rules_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts that describe every document, and whether rules learned from rated ones keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("good"))
    return quality_rules.judge(docs, quality_rules.train(docs.join(labels, "doc_id")))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All usable vectors on their 32 largest components.

    ``deviation`` is null where it exceeds a long, as it may from some ten million vectors on.
    """
    found = whiten(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
