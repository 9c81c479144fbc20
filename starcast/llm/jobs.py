"""End-to-end corpus jobs, each applying one operator to the full tables in a data folder."""

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.decontamination import find_contamination
from starcast.llm.documents import ID, TEXT
from starcast.llm.exact_dedup import find_exact_duplicates
from starcast.llm.jaccard_join import find_near_duplicates
from starcast.llm.language_id import LanguageIdentifier
from starcast.llm.line_dedup import remove_boilerplate
from starcast.llm.lsh_forest import LSHForest
from starcast.llm.minhash_dedup import find_minhash_duplicates
from starcast.llm.packing import assemble_sequences, pack_best_fit
from starcast.llm.periodic_runs import audit_runs, collapse_runs
from starcast.llm.pii import derive_corpus_key, pseudonymize
from starcast.llm.site_rules import ALLOW, BLOCK, Rule
from starcast.llm.token_alignment import align_tokens, score_links
from starcast.llm.tokenizing import tokenize_into_pieces
from starcast.llm.toxicity import ToxicityClassifier
from starcast.llm.url_filter import classify_urls

SEQUENCE_TOKENS = 2048
END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

# Spark redacts config values from logs and query plans when the key contains "secret".
PSEUDONYM_SECRET_CONF = "spark.starcast.llm.pseudonymSecret"

SITE_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove boilerplate lines that appear in ten or more sources from every document."""
    cleaned = remove_boilerplate(read(spark, folder, "documents"))
    return cleaned.select(ID, TEXT, "n_lines", "n_removed")


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity of 0.9 over three-word shingles."""
    return find_near_duplicates(
        read(spark, folder, "documents"), shingle_words=3, min_percent=90
    )


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every page's URL by the site rules, falling back to the default vocabulary."""
    return classify_urls(
        read(spark, folder, "pages").select("page_id", "url"), SITE_RULES
    ).drop("url")


def best_fit_packing(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of every piece."""
    return packing_manifest(read(spark, folder, "documents"), tokenizer_dir)


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, excluding the ``held_out`` third from training."""
    docs = read(spark, folder, "documents")
    held_out = _assign_fold(3) == 1
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(ID, held_out.alias("held_out"), "lang_pred", "score")


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many of each document's words overlap the benchmark, and which items they match."""
    contamination = find_contamination(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )
    n_matched_words = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span["length"]
    )
    return contamination.select(
        ID,
        "n_words",
        n_matched_words.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity, excluding the ``held_out`` fifth from training."""
    scored = fit_toxicity_classifier(spark, folder).predict(
        read(spark, folder, "documents")
    )
    return scored.select(
        ID, (_assign_fold(5) == 0).alias("held_out"), "score", "predicted"
    )


def pii_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the PII in every document with pseudonyms and report their spans.

    The key is read from ``spark.starcast.llm.pseudonymSecret``. If that is unset, the key is derived
    from the texts, so pseudonyms are consistent within this corpus but not across corpora.
    """
    docs = read(spark, folder, "documents")
    secret = spark.conf.get(PSEUDONYM_SECRET_CONF, None)
    if not secret:
        logging.getLogger(__name__).warning(
            "%s is not set, so pseudonyms will not link across deliveries",
            PSEUDONYM_SECRET_CONF,
        )
    docs = pseudonymize(docs, secret.encode() if secret else derive_corpus_key(docs))
    return docs.select(
        ID, TEXT, F.size("pii_spans").cast("long").alias("n_replaced"), "pii_spans"
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates and flag the document to keep in each group."""
    return find_exact_duplicates(read(spark, folder, "documents"))


def token_alignment(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align the byte-level and SentencePiece tokens of every document and score the alignment."""
    tokenizer_files = (
        tokenizer_path(name, tokenizer_dir)
        for name in (TOKENIZER_FILE, PIECE_MODEL_FILE)
    )
    aligned = align_tokens(read(spark, folder, "documents"), *tokenizer_files)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    scored = score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return scored.select(*scored.drop("groups_sha256").columns, "groups_sha256")


def periodic_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Count the runs of repeated words in every document and report the most repeated one."""
    return audit_runs(collapse_runs(read(spark, folder, "documents")))


def minhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group near duplicates with MinHash, at a similarity of 0.85 over three-word shingles."""
    return find_minhash_duplicates(
        read(spark, folder, "documents"), 3, LSHForest(min_percent=85)
    )


def fit_toxicity_classifier(spark: SparkSession, folder: str) -> ToxicityClassifier:
    """Fit a classifier on a folder's labels, holding out one fifth for evaluation."""
    labels = read(spark, folder, "labels").filter(_assign_fold(5) != 0)
    return ToxicityClassifier.fit(read(spark, folder, "documents"), labels)


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packed pieces, with a checksum in place of their token ids."""
    tokenizer_file = tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    pieces = tokenize_into_pieces(docs, tokenizer_file, SEQUENCE_TOKENS, END_ID)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_best_fit(pieces, SEQUENCE_TOKENS)


def packed_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packed training sequences with their token ids; see ``assemble_sequences``."""
    tokenizer_file = tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    pieces = tokenize_into_pieces(docs, tokenizer_file, SEQUENCE_TOKENS, END_ID)
    return assemble_sequences(pack_best_fit(pieces, SEQUENCE_TOKENS))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col(ID).cast("string")) % n_folds
