"""Queries that run the operators on full tables and produce digests for comparing runs.

Each query takes a SparkSession and the directory containing ``<table>.parquet``.
"""

from functools import reduce
from string import ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.llm.bpe import encode_and_decode
from wagebasket.llm.chat_template import parse_turns, unescape
from wagebasket.llm.chat_windows import build_window_parts
from wagebasket.llm.decontamination import find_contamination
from wagebasket.llm.expressions import prevent_inlining
from wagebasket.llm.html_extraction import extract_main_text, train_weakly_supervised
from wagebasket.llm.jaccard_join import find_similarity_components
from wagebasket.llm.line_dedup import remove_repeated_lines
from wagebasket.llm.pii import detect_pii
from wagebasket.llm.quality_classifier import score_documents, train_classifier
from wagebasket.llm.quality_rules import evaluate_quality_rules
from wagebasket.llm.source_mixing import SourceMix, cyclic_weights
from wagebasket.llm.warc import read_archives, write_archives
from wagebasket.storage.scratch import create_scratch_folder

BASE_KINDS = ("email", "ip", "card", "phone")
CONTEXT_TOKENS = 512
FOLDS, HELD_OUT_FOLD = 4, 2
MIN_QUALITY_SCORE = 0.7
SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    pages = read_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, train_weakly_supervised(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line sequences that occur earlier in the corpus from each document."""
    cleaned = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.withColumn(
        "removed", _format_spans(F.col("removed"), "start", "end")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document match the benchmark, and which items they match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count(F.col("item_ids")).alias("n_items"),
        _sha256(item_ids).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def conversation_digests(
    conversations: DataFrame, max_tokens: int = CONTEXT_TOKENS
) -> DataFrame:
    """Format ``conversations`` into windows and hash each conversation's turns and loss text.

    Digests cover a whole conversation, so it must fit in one row. Windowing has no such limit.
    """
    parts = build_window_parts(conversations, max_tokens, history=max_tokens // 4)
    return reduce(DataFrame.union, map(_parse_windows, parts))


def _parse_windows(windows: DataFrame) -> DataFrame:
    def extract_span(span: Column) -> Column:
        return unescape(
            F.substring("text", span["start"] + 1, span["end"] - span["start"])
        )

    def format_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    def concat_in_order(name: str) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct("first_turn", name)))[name], ""
        )

    new_turns = F.filter(
        parse_turns(F.col("text")), lambda _, index: index >= F.col("n_repeated")
    )
    return (
        windows.withColumn("new", prevent_inlining(new_turns))
        .withColumn("turns", F.array_join(F.transform("new", format_turn), ""))
        .withColumn("loss", F.array_join(F.transform("loss_spans", extract_span), ""))
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("new")).alias("n_turns"),
            _sha256(concat_in_order("turns")).alias("turns_sha256"),
            F.sum(F.length("loss")).alias("loss_chars"),
            _sha256(concat_in_order("loss")).alias("loss_sha256"),
            F.sum(F.length("text")).alias("formatted_chars"),
            F.count("*").alias("n_windows"),
        )
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its group of exact and near duplicates."""
    return find_similarity_components(read_table(spark, data_dir, "documents")).drop(
        "n_rows"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts and whether it passes the quality rules."""
    return evaluate_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", F.round("distance", 3).alias("distance")),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document, with counts for the four most common kinds."""

    def findings_of(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    return detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(_count(findings_of(kind)).alias(f"n_{kind}") for kind in BASE_KINDS),
        _sha256(_format_spans(findings_of(*BASE_KINDS), "kind", "start", "end")).alias(
            "base_sha256"
        ),
        _format_spans(F.col("findings"), "kind", "start", "end").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a classifier trained with a quarter of the labels held out."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    return score_documents(
        docs, train_classifier(docs, labels.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token IDs and decoded text."""
    return encode_and_decode(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        _count(F.col("token_ids")).alias("n_tokens"),
        _sha256(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in the new directory ``output_dir`` and list their records.

    Newly written archives should have no unreadable ranges, so finding one raises an error.
    """
    output_dir = output_dir or f"{create_scratch_folder(spark, 'archives').path}/pages"
    write_archives(read_table(spark, data_dir, "pages"), output_dir)
    headers = F.col("headers")
    is_revisit = F.col("record_type") == "revisit"
    error = F.raise_error(
        F.concat_ws(" ", "damage", F.lit("in"), "file", F.lit("at"), "offset")
    )
    header_digest = _base32_to_hex(
        F.substring_index(headers["warc-payload-digest"], ":", -1)
    )
    return read_archives(spark, output_dir).select(
        headers["page-id"].cast("long").alias("page_id"),
        F.when(is_revisit, headers["payload-length"].cast("long"))
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, header_digest)
        .otherwise(F.sha1("payload"))
        .alias("payload_digest"),
        F.coalesce("record_type", error).alias("record_type"),
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix with cyclic source weights 1, 2 and 3."""
    mix = SourceMix(read_table(spark, data_dir, "documents"))
    return mix.repetitions(mix.recipe(cyclic_weights(mix.sources, SOURCE_WEIGHTS)))


def _base32_to_hex(sha1: Column) -> Column:
    """Convert a 32-character base32 digest to hex, mapping every 8 characters to 10 hex digits."""
    base32hex = F.translate(
        sha1, f"{ascii_uppercase}234567", (digits + ascii_uppercase)[:32]
    )
    chunks = (
        F.conv(F.substring(base32hex, start, 8), 32, 16) for start in range(1, 32, 8)
    )
    return F.lower(F.concat(*(F.lpad(chunk, 10, "0") for chunk in chunks)))


def _format_spans(spans: Column, *fields: str) -> Column:
    strings = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[field] for field in fields))
    )
    return F.array_join(strings, ",")


def _count(items: Column) -> Column:
    return F.size(items).cast("long")


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)
