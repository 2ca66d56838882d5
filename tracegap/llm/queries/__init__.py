"""Queries that run each corpus operator on its full table, as functions of ``(spark, data_dir)``.

Each query summarises an operator's output with per-row counts, digests and flags. Where the result
can be expressed in SQL, this directory has a DuckDB reference ``.sql`` file named after the query.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha1,
    sha2,
    size,
    transform,
)

from tracegap.llm import (
    boilerplate,
    decontamination,
    markup,
    mixing,
    pii,
    quality,
    recipe,
    secrets,
    sharding,
    simhash,
    substrings,
    suffixes,
    warc,
)
from tracegap.llm.expressions import utf8, words
from tracegap.llm.frames import store
from tracegap.llm.tables import read_table
from tracegap.sources.scratch import new_scratch_path

# Storage overhead per row, in addition to its text.
ROW_OVERHEAD_BYTES = 16


def get_reference_sql(name: str) -> str:
    """Return the reference SQL for the named query."""
    return Path(__file__).with_name(f"{name}.sql").read_text("utf-8")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's target, and the words it adds to the mix."""
    word_count = size(words("text")).alias("size")
    sizes_df = store(
        read_table(spark, data_dir, "documents").select("doc_id", "source", word_count)
    )
    weights = mixing.assign_round_robin_weights(sizes_df, recipe.WEIGHT_CYCLE)
    plan_df = mixing.plan_mix(sizes_df, weights, size=col("size"), **recipe.MIX_PARAMS)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, with the matching items and spans."""
    contamination_df = decontamination.mark_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
        **recipe.DECONTAMINATION_PARAMS,
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        _format_spans(col("matches"), "item_id").alias("spans"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a new WARC archive and read them back through its index."""
    archive_path = new_scratch_path(spark, "warc")
    index_df = warc.write_archive(read_table(spark, data_dir, "pages"), archive_path)
    return warc.read_pages(index_df, archive_path).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum ID in its near-duplicate group."""
    documents = read_table(spark, data_dir, "documents")
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return simhash.group_near_duplicates(documents, **recipe.SIMHASH_PARAMS).select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates."""
    key = spark.conf.get(recipe.SURROGATE_KEY_SETTING, None)
    return pii.replace_personal_data(
        read_table(spark, data_dir, "documents"), key
    ).select(
        "doc_id", "text", "n_replaced", array_join("pii_kinds", ",").alias("kinds")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of duplicate words removed per document, and a digest of the rest."""
    deduplicated_df = substrings.remove_repeats(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated_df.withColumn("kept", words("text")).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's regex matches, plus all its secret spans."""
    documents = read_table(spark, data_dir, "documents")
    secrets_df = secrets.find_secrets(
        documents, secrets.train_tagger(documents), whole_matches=True
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return secrets_df.select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secrets.PATTERNS
        ],
        sha2(_format_spans(filter_by_kind(*secrets.PATTERNS), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("secrets"), "kind").alias("spans"),
    )


def site_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's visible text, without boilerplate lines repeated across its site."""
    text = markup.extract_visible_text("html").alias("text")
    pages = store(read_table(spark, data_dir, "pages").select("page_id", "url", text))
    return boilerplate.drop_boilerplate(pages).select(
        "page_id", "host", "n_lines", "n_dropped", "text"
    )


def uniform_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with shards balanced by row count."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return sharding.assign_shards(documents, recipe.NUM_SHARDS).select(
        "doc_id",
        (length(utf8("text")).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(utf8("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, calibrated per language."""
    documents = read_table(spark, data_dir, "documents")
    cutoffs = quality.calibrate_cutoffs(
        documents, read_table(spark, data_dir, "labels")
    )
    return quality.apply_rules(documents, cutoffs).select(
        "doc_id",
        *quality.BASE_METRICS,
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of duplicate bytes removed per document, and a digest of the rest."""
    return suffixes.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as a comma-separated string of ``label:start:end`` entries."""
    formatted_spans = transform(
        spans,
        lambda span: concat_ws(":", span[label_field], span["start"], span["end"]),
    )
    return array_join(formatted_spans, ",")
