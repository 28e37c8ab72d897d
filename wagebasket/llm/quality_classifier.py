"""Score document quality with a byte-level neural network.

The network is trained on a bounded sample of labelled documents. Its few thousand weights are
serialized with the tasks, which score each document in full, so inference requires no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.llm.batches import map_column
from wagebasket.llm.byte_network import ByteNetwork, fit_network
from wagebasket.llm.expressions import text_or_empty
from wagebasket.storage.scratch import create_scratch_folder, stage

MAX_TRAINING_ROWS = 8000
MAX_TRAINING_BYTES = 32 * 2**20


def train_classifier(
    docs: DataFrame,
    labels_df: DataFrame,
    label_col: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> ByteNetwork:
    """Train a network to predict the 0/1 ``label_col`` of ``labels_df`` from the full text.

    The training sample is capped at ``max_rows`` documents and ``max_bytes`` in total. Documents
    are sampled by id hash so the result doesn't depend on partitioning. Documents larger than 1% of
    ``max_bytes`` are excluded.

    Null labels, labels without a matching document, null ids and ids with conflicting labels are
    ignored. Null texts are treated as empty. Rows are deduplicated by id, keeping the text that
    sorts last. With no training examples, the network scores every text 0.5.
    """
    valid_labels_df = (
        labels_df.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sort_keys = F.xxhash64("doc_id"), "doc_id"
    sampled_labels_df = valid_labels_df.orderBy(*sort_keys).limit(max_rows)
    candidates_df = (
        docs.select("doc_id", text_or_empty().cast("binary").alias("bytes"))
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .filter(F.length("bytes") <= max_bytes // 100)
        .groupBy("doc_id", "label")
        .agg(F.max("bytes").alias("bytes"))
        .withColumn("size", F.length("bytes"))
    )
    with create_scratch_folder(docs.sparkSession, "examples") as scratch_dir:
        candidates_df = stage(candidates_df, f"{scratch_dir}/candidates")
        # The single-partition window reads only ids and sizes. Texts are fetched for rows that fit.
        within_budget = F.sum("size").over(Window.orderBy(*sort_keys)) <= max_bytes
        selected_ids_df = F.broadcast(
            candidates_df.select("doc_id", within_budget.alias("fits")).filter("fits")
        )
        sample = (
            candidates_df.join(selected_ids_df, "doc_id", "left_semi")
            .orderBy(*sort_keys)
            .collect()
        )
    return fit_network(
        [bytes(row.bytes) for row in sample], [row.label for row in sample]
    )


def score_documents(
    docs: DataFrame, network: ByteNetwork, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and ``score``, the probability of label 1 for the full text.

    Null texts are scored as empty strings, which are encoded as one chunk of padding. Rows are
    processed independently, so duplicate rows and null ids pass through. Other columns are ignored,
    and empty input produces empty output.
    """
    text_bytes = text_or_empty().cast("binary")
    return map_column(
        docs,
        keep,
        text_bytes,
        lambda batch: zip(network.probabilities(batch)),
        "score double",
    )
