"""Tests for deduplicating repeated sequences of lines."""

from random import Random

from tests.llm.support import assert_agrees_with_sql, documents
from tests.support import assert_same_rows
from wagebasket.llm import queries, queries_sql
from wagebasket.llm.line_dedup import deduplicate_lines, remove_repeated_lines


def test_removes_later_duplicate_windows_and_merges_overlaps(spark):
    long_text = "\n".join(f"line {number}" for number in range(30_000))
    cases = [
        (1, "a\nb\nc\nd\ne", "a\nb\nc\nd\ne", []),
        (1, "a\nb\nc\nd\ne", "a\nb\nc\nd\ne", []),
        (2, "x\na\nb\nc\nd\ny\nc\nd\ne", "x\ny", [(1, 5), (6, 9)]),
        (3, "a\nb\nz\nc\nd", "a\nb\nz\nc\nd", []),
        (4, "\n a \n\nb\r\nc\n\nq", "\n\nq", [(1, 5)]),
        (5, "p\nq\nr\np\nq\nr", "p\nq\nr", [(3, 6)]),
        (6, "a\nb", "a\nb", []),
        (7, None, None, []),
        (8, "", "", []),
        (9, "\n\n\n\n\n", "\n\n\n\n\n", []),
        (None, "a\nb\nc", "", [(0, 3)]),
        (10, long_text, long_text, []),
        (11, f"{long_text}\nend", "end", [(0, 30_000)]),
    ]
    result = remove_repeated_lines(
        documents(spark, [case[:2] for case in cases])
    ).collect()
    actual = [(row.doc_id, row.text, list(map(tuple, row.removed))) for row in result]
    assert sorted(actual, key=str) == sorted(
        [(case[0], *case[2:]) for case in cases], key=str
    )


def test_deduplicate_lines_drops_emptied_documents_and_preserves_other_columns(spark):
    docs = documents(
        spark, enumerate(["a\nb\nc", "a\nb\nc\n", "né\na\nb\nc", None, " "])
    )
    result = deduplicate_lines(docs)
    assert result.dtypes == docs.dtypes
    assert_same_rows(
        result.filter("removed = 'theirs' AND owner = 'theirs'").select(
            "doc_id", "text", "n_chars"
        ),
        [(0, "a\nb\nc", 5), (2, "né", 2), (3, None, None), (4, " ", 1)],
    )


def test_random_short_documents_match_sql(spark, small, tmp_path):
    rng = Random(0)
    lines = [*"abcde", " a", ""]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 9))) for _ in range(300)]
    stored_docs = queries.read_table(spark, small, "documents")
    docs = (
        documents(spark, enumerate([*texts, None], 1000))
        .select(stored_docs.columns)
        .union(stored_docs)
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.deduplicated_lines(spark, str(tmp_path))
    assert_agrees_with_sql(result, queries_sql.DEDUPLICATED_LINES, documents=docs)


def test_stored_documents_match_single_pass_reference(spark, medium):
    seen, expected = set(), []
    for row in (
        queries.read_table(spark, medium, "documents").orderBy("doc_id").collect()
    ):
        lines, removed = row.text.split("\n"), set()
        non_blank = [
            (i, stripped)
            for i, line in enumerate(lines)
            if (stripped := line.encode().strip())
        ]
        for indices, window in (
            zip(*non_blank[i : i + 3]) for i in range(len(non_blank) - 2)
        ):
            removed.update(range(indices[0], indices[-1] + 1) if window in seen else ())
            seen.add(window)
        retained_lines = (line for i, line in enumerate(lines) if i not in removed)
        expected.append((row.doc_id, "\n".join(retained_lines), len(removed)))
    assert any(n_removed for *_, n_removed in expected)
    result = queries.deduplicated_lines(spark, medium)
    assert_same_rows(result.select("doc_id", "text", "n_removed"), expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()
