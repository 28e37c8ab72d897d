"""Pipeline stages that transform raw documents into token ids.

Each stage takes a Spark session, the previous stage's output and the base path of the tables. All
stages except the last preserve the input columns, regardless of their names. Empty input produces
empty output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.llm.bpe import encode_and_decode
from wagebasket.llm.decontamination import remove_contaminated
from wagebasket.llm.jaccard_join import remove_near_duplicates
from wagebasket.llm.line_dedup import deduplicate_lines
from wagebasket.llm.quality_rules import keep_good_documents
from wagebasket.llm.queries import read_table
from wagebasket.storage.scratch import create_scratch_folder, stage

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def filter_by_quality(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Long texts are evaluated in full and aren't rejected for their length. Duplicate rows get the
    same result.
    """
    return keep_good_documents(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, location: str
) -> DataFrame:
    """Remove line sequences seen earlier in the corpus and drop documents that become blank.

    Null and empty texts are unchanged, and long texts are scanned in full. The document with the
    lowest id keeps each sequence, and duplicate rows get the same result.
    """
    return deduplicate_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, location: str
) -> DataFrame:
    """Keep one row per group of near-duplicate texts, choosing the lowest id.

    Rows with a null id, null text or no words are kept. Long texts are compared on all shingles.
    """
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` passage, along with their duplicates.

    Rows with null text or no words are kept. Long texts are scanned in full.
    """
    return remove_contaminated(docs, read_table(spark, location, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Return each row's id, language, source, ``token_ids``, token count and decoded text hash.

    Null or empty texts have no tokens, long texts are never truncated, and duplicate rows are kept.
    """
    summary_cols = {
        "n_tokens": F.size("token_ids"),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    encoded_df = encode_and_decode(docs, keep=("doc_id", "lang", "source"))
    return encoded_df.withColumns(summary_cols).drop("decoded")


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], location: str
) -> DataFrame:
    """Run the named ``stages`` in order on the ``documents`` table, materializing each output.

    Outputs are written to the cluster's shared storage, so losing an executor doesn't recompute
    completed stages. Only the final output is retained after the run.
    """
    docs = read_table(spark, location, "documents")
    *intermediate_stages, (_, final_transform) = stages
    with create_scratch_folder(spark, "pipeline") as scratch_dir:
        for name, transform in intermediate_stages:
            docs = stage(transform(spark, docs, location), f"{scratch_dir}/{name}")
        return stage(final_transform(spark, docs, location))
