"""Queries that run each corpus operator on a full table from a data directory and return a compact report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.columns import fill_null
from wattledger.llm.decontamination import flag_contaminated
from wattledger.llm.embeddings import group_similar_vectors
from wattledger.llm.frames import document_keys
from wattledger.llm.language import train_language_identifier
from wattledger.llm.license_templates import MENTION_TEMPLATES, NOTICE_TEMPLATES
from wattledger.llm.licenses import scan_licenses
from wattledger.llm.minhash import MinHash
from wattledger.llm.near_duplicates import group_near_duplicates
from wattledger.llm.packing import pack_documents
from wattledger.llm.sharding import assign_shards
from wattledger.llm.token_records import read_token_records, write_token_records
from wattledger.llm.toxicity import TOXICITY_THRESHOLD, train_toxicity_model
from wattledger.llm.url_filter import (
    DEFAULT_BLOCK_RULES,
    classify_urls,
    create_rule_table,
    make_site_rule,
)
from wattledger.llm.warc import read_records, write_archives
from wattledger.session import materialize, new_scratch_dir, repartition_if_small

# Site-level allow and block rules for the example crawl. These take precedence over the URL patterns.
SITE_RULES = (
    make_site_rule("org/", "allow"),
    make_site_rule("example.org/es/", "block"),
    make_site_rule("example.org/en/1", "block"),
    make_site_rule("com/fr/", "allow"),
    make_site_rule("com/de/", "block"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the score of its best-matching notice.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover only verbatim ``MENTION_TEMPLATES`` matches.
    """
    scanned = scan_licenses(
        read_corpus_table(spark, data_dir, "documents"),
        MENTION_TEMPLATES + NOTICE_TEMPLATES,
    )
    mentions = F.filter(
        "notices",
        lambda notice: notice["verbatim"]
        & (notice["template"] < len(MENTION_TEMPLATES)),
    )
    return scanned.withColumn("base", mentions).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"),
        F.array_max("base.start").cast("long").alias("last_word"),
        _join_distinct_labels("base.label").alias("base_labels"),
        _join_distinct_labels("notices.label").alias("labels"),
        fill_null(F.array_max("notices.score")).alias("score"),
    )


def mixture_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document chunks packed into 2048-token windows that each match the corpus's source mixture."""
    chunks = pack_documents(_read_documents(spark, data_dir))
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs whose four-word shingles have a Jaccard similarity >= 0.8."""
    return group_near_duplicates(
        _read_documents(spark, data_dir), MinHash(shingle_words=4)
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum after shuffling into eight shards of equal row count."""
    text = fill_null("text", "").cast("binary")
    size = (F.octet_length(text).cast("long") + 1).alias("size")
    checksum = F.crc32(text).alias("text_crc32")
    digests = materialize(
        read_corpus_table(spark, data_dir, "documents").select(
            *document_keys(), size, checksum
        )
    )
    return assign_shards(digests, 8, content="text_hash").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the documents and holding out the rest."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    identifier = train_language_identifier(docs.where(~held_out))
    predictions = identifier.with_verdicts(
        docs.select("doc_id", held_out.alias("held_out"), "text")
    )
    lang = F.col("verdict.lang").alias("lang_pred")
    return predictions.select(
        "doc_id",
        "held_out",
        lang,
        "verdict.score",
        "verdict.rejected",
        "verdict.cross_entropy",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order, and identify the item."""
    return flag_contaminated(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by its longest matching site rule (reported as ``rule``), falling back to URL patterns."""
    classified = classify_urls(
        read_corpus_table(spark, data_dir, "pages"),
        create_rule_table(spark, SITE_RULES + DEFAULT_BLOCK_RULES),
    )
    site_rule = F.when(F.col("priority") > 0, F.substr("pattern", F.lit(len("||") + 1)))
    return classified.select(
        "page_id", "host", "path", site_rule.alias("rule"), "verdict", "pattern"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on three quarters of the labels and holding out the rest."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def similar_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's group and its number of neighbours with cosine similarity >= 0.9."""
    return group_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in the shared scratch directory, then read back and summarize each record."""
    path = new_scratch_dir(spark, "warc")
    records = read_records(
        write_archives(
            repartition_if_small(read_corpus_table(spark, data_dir, "pages")), path
        ),
        path,
    )
    return records.select(
        "page_id",
        F.coalesce(F.octet_length("payload"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records to the shared scratch directory, then read back and summarize each."""
    path = new_scratch_dir(spark, "token-records")
    records = read_token_records(
        write_token_records(read_corpus_table(spark, data_dir, "documents"), path), path
    )
    return records.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


def _join_distinct_labels(labels_col: str) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels_col)), ",")
