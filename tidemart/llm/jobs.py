"""Jobs that run each operator on a folder of corpus tables with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
)

from tidemart.llm.decontamination import find_contamination
from tidemart.llm.extraction import extract_main_text
from tidemart.llm.licenses import scan_licenses
from tidemart.llm.packing import pack_documents
from tidemart.llm.quality import evaluate_quality
from tidemart.llm.repeats import find_repeats
from tidemart.llm.shards import TokenShards
from tidemart.llm.simhash import group_near_duplicates
from tidemart.llm.text import sanitize_text, split_words
from tidemart.llm.tokens import ID_TYPE
from tidemart.llm.toxicity import score_toxicity, train_toxicity
from tidemart.llm.urls import (
    SiteRule,
    classify_urls,
    mine_block_rules,
    build_seed_labels,
)
from tidemart.operators.spread import repartition_if_small
from tidemart.storage.scratch import new_scratch_path

SITE_RULES = (
    SiteRule("allow", "com", "/"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("block", "net", "/es/"),
    SiteRule("block", "net", "/fr/"),
)

TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document against the language profiles and flag whether it passes the filter."""
    return evaluate_quality(_read_documents(spark, folder))


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's full-text license match and any license notices it contains."""
    matches = scan_licenses(_read_documents(spark, folder))
    return matches.withColumn("notices", array_join("notices", ","))


def token_shard_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token shards and read back each document's position and checksum."""
    shards = TokenShards(spark, new_scratch_path(spark, "tokens")).write(
        _read_documents(spark, folder)
    )
    return shards.documents().select(
        "doc_id",
        "start",
        (length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add ``ids_crc32`` to packed chunks so a data loader can verify their token IDs."""
    position_cols = ["doc_id", "piece", "start", "length"]
    return chunks.select(
        *position_cols, crc32("ids").alias("ids_crc32"), "sequence_id", "offset", "ids"
    )


def packing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    return with_checksums(pack_documents(_read_documents(spark, folder))).drop("ids")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main article text from each web page."""
    articles = extract_main_text(
        repartition_if_small(read_table(spark, folder, "pages"))
    )
    return articles.withColumn("n_chars", length("text").cast("long"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using the site rules and the rules mined from seed labels."""
    pages = read_table(spark, folder, "pages")
    return classify_urls(
        pages, SITE_RULES, mine_block_rules(build_seed_labels(pages, SITE_RULES))
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a toxicity model with a quarter of the labels held out, then score every document."""
    docs = _read_documents(spark, folder)
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = train_toxicity(
        docs, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matched items."""
    contamination = find_contamination(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, count words removed as duplicates of earlier documents and hash the rest."""
    deduped = find_repeats(_read_documents(spark, folder)).withColumn(
        "kept", split_words(sanitize_text("text"))
    )
    return deduped.select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = group_near_duplicates(_read_documents(spark, folder))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))
