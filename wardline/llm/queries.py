"""Each operator applied to a folder's tables, with its results in plain columns.

Every function takes (spark, tables_dir) and reads whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import chat_format, decontamination, language, near_duplicates, packing, personal_data
from wardline.llm import phrases, piece_codec, quality_classifier, quality_rules, secret_scan, toxicity
from wardline.llm.samples import in_fold
from wardline.llm.tables import read_table, write_once

TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document. A quarter of the documents, marked held_out, teaches the model nothing."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = language.train_language_model(docs.where(~held_out))
    scored = language.with_language(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "language.lang_pred", "language.score")


def quality_rule_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measurements, its failed rules as bits, and whether the current policy keeps it."""
    ledger = quality_rules.rule_ledger(read_table(spark, tables_dir, "documents"))
    base = quality_rules.Policy("base", quality_rules.BASE_RULES)
    base_failed = ~quality_rules.passes(base)
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & quality_rules.passes(quality_rules.PROSE_V1)).alias("kept"),
        "failed",
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and a digest of the passages' ids."""
    hits = decontamination.benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of shingles and the smallest doc_id of its near-duplicate group."""
    groups = near_duplicates.jaccard_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def repaired_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All conversations with legal roles, as rendered pieces in order."""
    return chat_format.repair_conversations(read_table(spark, tables_dir, "conversations"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is of good quality. A third of the documents, marked held_out, teaches the model nothing."""
    stats = write_once(quality_classifier.with_statistics(read_table(spark, tables_dir, "documents")), "text-statistics")
    held_out = in_fold("doc_id", 3, 1)
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    model = quality_classifier.fit_discriminant(stats.where(~held_out).join(labels, "doc_id"))
    scored = quality_classifier.quality_scores(stats, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of secrets in every document, with counts and a digest of the three basic kinds."""
    found = secret_scan.with_secrets(read_table(spark, tables_dir, "documents"))
    basic = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def text(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(text(basic), 256).alias("base_sha256"), text(F.col("secrets")).alias("spans")
    )


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that are more likely toxic than not, with the chance of each category."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    chain = toxicity.train_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.with_toxicity(docs, chain).select("doc_id", "toxicity.*").where("toxic >= 0.5")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in every document, with counts and a digest of the known formats."""
    found = personal_data.personal_data(read_table(spark, tables_dir, "documents"))
    formats = list(personal_data.FORMATS)
    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in formats),
        F.sha2(personal_data.span_text(formats), 256).alias("base_sha256"),
        personal_data.span_text([*formats, personal_data.CONTEXT_KIND]).alias("spans"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into training sequences. The tokenizer's folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), os.path.join(folder, TOKENIZER))
    return pieces.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words most belong together, best first."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's number of SentencePiece ids, with digests of the ids and of the text they decode to."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    coded = piece_codec.with_pieces(read_table(spark, tables_dir, "documents").select("doc_id", "text"), model)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
