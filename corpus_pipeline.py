"""Filter, deduplicate, decontaminate and tokenize a corpus of raw documents."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from wagebasket.llm import pipeline
from wagebasket.session import build_session

STAGES = [
    ("quality_rules", pipeline.filter_by_quality),
    ("line_dedup", pipeline.remove_repeated_lines),
    ("jaccard_join", pipeline.drop_near_duplicates),
    ("decontamination", pipeline.drop_contaminated),
    ("bpe_encoding", pipeline.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the token ids."""
    return pipeline.run_stages(spark, STAGES, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "source", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.source).write.parquet(arguments.output)
