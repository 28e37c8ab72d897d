"""End-to-end tests for the corpus pipeline, using synthetic documents."""

import os
from random import Random

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import documents, generate_prose
from tests.support import assert_same_rows
from wagebasket.llm.bpe import DEFAULT_TOKENIZER_FILE


def _run_pipeline(spark, data_dir, rows, items):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.createDataFrame(
        list(enumerate(items)), "item_id long, text string"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(data_dir))


def test_applies_every_stage_and_retains_clean_documents(spark, tmp_path):
    rng = Random(0)
    clean_texts = [generate_prose(rng, rng.randint(60, 300)) for _ in range(20)]
    single_line = generate_prose(rng, 200).replace("\n", " ")
    unique_text = generate_prose(rng, 60)
    benchmark_item = generate_prose(rng, 15)
    retained = [
        *enumerate(clean_texts),
        (20, single_line),
        (None, generate_prose(rng, 20_000), None, None),
    ]
    dropped = [
        (30, generate_prose(rng, 200).replace(" ", "### ")),
        (31, None),
        (32, ""),
        (33, clean_texts[0]),
        (34, f"{single_line} Also this."),
        (20, single_line),
        (35, f"{generate_prose(rng, 100)} {benchmark_item}"),
    ]
    result = _run_pipeline(
        spark,
        tmp_path,
        [*retained, *dropped, (40, f"{unique_text}\n{clean_texts[1]}")],
        [benchmark_item],
    )

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    expected = [
        (row[0], tokenizer.encode(row[1]).ids) for row in [*retained, (40, unique_text)]
    ]
    assert_same_rows(result.select("doc_id", "token_ids"), expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert _run_pipeline(spark, tmp_path, [], []).isEmpty()
