"""Corpus jobs of ``(spark, data_dir)``: each applies one operator to a whole
table of the folder and returns one row per input row, passage or packed row."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelog.llm import secret_ledger
from lurelog.llm.bpe_lexicon import encode_documents
from lurelog.llm.filter_audit import audit_filters
from lurelog.llm.lattice_dedup import near_duplicates
from lurelog.llm.merkle_manifest import prove_rows, row_hash
from lurelog.llm.ngram_jaccard import JaccardRule, jaccard_groups
from lurelog.llm.page_text import extract_text
from lurelog.llm.passage_dedup import repeated_passages
from lurelog.llm.quality_classifier import score_quality
from lurelog.llm.quality_rules import assess
from lurelog.llm.source_mixing import mix_sources
from lurelog.llm.suffix_dedup import remove_repeats
from lurelog.llm.token_packing import pack_documents
from lurelog.sources.work import new_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def vocabulary_path(name: str) -> str:
    """A file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups documents that share at least 85 % of their 4-word shingles."""
    return jaccard_groups(_read(spark, data_dir, "documents"), JaccardRule(words=4, percent=85))


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs all documents into rows of 2,048 token ids for training."""
    return pack_documents(_read(spark, data_dir, "documents"), vocabulary_path(BYTE_RANKS))


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for judging the classifier."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document's quality, learned from two thirds of the labels."""
    labels = _read(spark, data_dir, "labels").filter(~is_held_out(F.col("doc_id")))
    scores = score_quality(_read(spark, data_dir, "documents"), labels.select("doc_id", F.col("quality").alias("label")))
    return scores.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracts the main text of every web page."""
    return extract_text(_read(spark, data_dir, "pages"))


def _spans(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["rule"], f["start"], f["end"])), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists the places of all secrets in every document, with counts and a
    checksum for the three base rules."""
    documents = _read(spark, data_dir, "documents")
    found = secret_ledger.find_secrets(documents, new_path(spark, "secret-ledger"), ["doc_id"])
    of = lambda *names: F.filter("findings", lambda f: f["rule"].isin(*names))
    base = [rule.name for rule in secret_ledger.BASE_RULES]
    return found.select(
        "doc_id",
        *(F.size(of(name)).cast("long").alias(f"n_{name}") for name in base),
        F.sha2(_spans(of(*base)), 256).alias("base_sha256"),
        _spans(F.col("findings")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places every document in a mix that evens out large and small sources."""
    return mix_sources(_read(spark, data_dir, "documents"))


def copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finds passages of 50 words or more that earlier documents also have."""
    return repeated_passages(_read(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures every document and says whether the quality rules keep it."""
    return assess(_read(spark, data_dir, "documents"), ["doc_id"])


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes and decodes every document, with checksums of both results."""
    encoded = encode_documents(_read(spark, data_dir, "documents"), vocabulary_path(WORD_VOCABULARY), decode=True)
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), "decoded_sha256")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups embeddings with a cosine of 0.95 or more."""
    return near_duplicates(_read(spark, data_dir, "embeddings"), cosine=0.95)


def manifest_proofs(spark: SparkSession, data_dir: str, **sizes: int) -> DataFrame:
    """Proves every document's place in the dataset's Merkle tree, and tells
    documents whose text a later copy has changed. The copy checked here has
    lost the capital letters of about a third of the documents."""
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    leaf = row_hash(*columns)
    claim = F.when(changed, row_hash(*columns[:-1], lowered)).otherwise(leaf)
    proofs = prove_rows(_read(spark, data_dir, "documents"), "doc_id", "lang", leaf, claim, **sizes)
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))


def unrepeated_bytes(spark: SparkSession, data_dir: str, **sizes: int) -> DataFrame:
    """Takes every stretch of 100 bytes or more that occurs earlier out of the
    documents, with a checksum of what stays."""
    kept = remove_repeats(_read(spark, data_dir, "documents"), **sizes)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return kept.select(
        "doc_id",
        (F.octet_length("kept") + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def filter_rules() -> dict[str, Column]:
    """Failure conditions of four text filters: short (A), few different words
    (B), many capital letters (C), symbols of markup (D)."""
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")) > 2 * F.length("text"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per source what five filters remove in every order; the fifth (E)
    fails texts that a smaller id has too."""
    marks = _read(spark, data_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return audit_filters(_read(spark, data_dir, "documents"), filter_rules(), "E", marks)
