"""Queries that run each operator with its standard settings, given (spark, data_dir)."""

import logging
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, concat_ws, sha2, size

from gridshift.llm import (
    bpe,
    fingerprints,
    licenses,
    mixing,
    near_duplicates,
    pii,
    quality,
    substrings,
    toxicity,
    urls,
)
from gridshift.llm.corpus import read_table, words
from gridshift.llm.vocabulary import Vocabulary, tokenizer_file

log = logging.getLogger(__name__)

STANDARD_MIX = mixing.MixConfig(
    lambda sources: list(islice(cycle((5, 2, 1)), len(sources)))
)
STANDARD_TOKENIZER = "word_bpe_49k.json"
STANDARD_URL_RULES = (
    ("org", "/", urls.ALLOW),
    ("example.org", "/es/", urls.BLOCK),
    ("example.org", "/en/1", urls.BLOCK),
    ("com", "/fr/", urls.ALLOW),
    ("com", "/de/", urls.BLOCK),
)

# Spark redacts a config value from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.gridshift.surrogate.secret"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words used per document in a mix with source weights 5, 2, 1, ..."""
    return mixing.CorpusMix(
        read_table(spark, data_dir, "documents"), STANDARD_MIX
    ).usage()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and verdict."""
    rules = pa.table(list(zip(*STANDARD_URL_RULES)), ["host", "path", "verdict"])
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return urls.apply_url_rules(pages, spark.createDataFrame(rules)).drop("url")


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules and whether it passes the standard policy."""
    return quality.apply_policy(
        quality.write_ledger(_read_texts(spark, data_dir))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failure_bits",
        "failed_rules",
        "policy_version",
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each policy and rule, count the documents and words recovered by dropping the rule."""
    return quality.compute_ablations(quality.write_ledger(_read_texts(spark, data_dir)))


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity and whether it is toxic."""
    scored = toxicity.score(
        _read_texts(spark, data_dir), train_severity_model(spark, data_dir)
    )
    return scored.select("doc_id", "toxic", "severity", "grade", "p_toxic")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word passages found in earlier documents."""
    normalized_text = concat_ws(" ", words(col("kept_text")))
    return substrings.deduplicate_substrings(
        _read_texts(spark, data_dir), min_words=50
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document mentions, with positions for the three most common."""
    common = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*licenses.COMMON_NAMES)
    )
    return licenses.scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(common).cast("long").alias("n_base"),
        array_min(common["word"]).alias("first_word"),
        array_max(common["word"]).alias("last_word"),
        licenses.format_labels(common).alias("base_labels"),
        "labels",
        "score",
        "terms",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token IDs and decoded text."""
    return tokenize_documents(_read_texts(spark, data_dir)).drop("token_ids")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative."""
    clusters = near_duplicates.near_duplicate_classes(_read_texts(spark, data_dir))
    return clusters.withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII and secrets replaced by surrogates."""
    return pii.replace_personal_data(
        _read_texts(spark, data_dir), get_surrogate_key(spark)
    )


def source_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one checksum per source, independent of paragraph order and layout."""
    docs = fingerprints.with_fingerprints(read_table(spark, data_dir, "documents"))
    sums = fingerprints.sum_fingerprints(docs, ["source"])
    return sums.withColumn("fingerprint", fingerprints.to_hex(col("fingerprint")))


def train_severity_model(spark: SparkSession, data_dir: str) -> toxicity.SeverityModel:
    """Train the toxicity model on the dataset's labelled documents."""
    return toxicity.fit_from_binary_labels(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "labels")
    )


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's surrogate key. The default is public and only suitable for testing."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if key is None:
        log.warning(
            "%s is not set, so the surrogates rest on a public key",
            SURROGATE_KEY_SETTING,
        )
    return "public-trial-key" if key is None else key


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Return each row's doc_id, n_tokens, token ID and decoded text checksums, and token_ids."""
    vocabulary = Vocabulary(tokenizer_file(STANDARD_TOKENIZER))
    return bpe.encode_and_decode(docs.select("doc_id", "text"), vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
