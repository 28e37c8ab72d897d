"""Column expressions on texts and on arrays of words or lines."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

NON_SPACE_PATTERN = r"[^\x20\x09-\x0D]"


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_hash() -> Column:
    """Hash the text, to distinguish documents whose ``doc_id`` is duplicated or null."""
    return F.xxhash64(text_or_empty())


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z in ``text``, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def matches(text: Column, pattern: str) -> Column:
    """Extract all matches of ``pattern``, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    An expression used inside a lambda is otherwise re-evaluated for every element, which makes the
    cost quadratic in the length of the text.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` so that the optimizer does not inline it into downstream filters."""
    return F.explode(F.array(value))


def map_sliding_windows(
    items: Column, width: int, func: Callable[[list[Column], Column], Column]
) -> Column:
    """Apply ``func(window, start)`` to each sliding window. ``items`` must be cheap to evaluate."""
    first_items = F.slice(items, 1, F.greatest(F.size(items) - (width - 1), F.lit(0)))
    return F.transform(
        first_items,
        lambda first, i: func([first, *(items[i + k] for k in range(1, width))], i),
    )


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open range ``[start, end)``."""
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and sort them. Spans must be short and non-empty."""

    def to_spans(covered: Column) -> Column:
        def find_boundaries(step: int) -> Column:
            return F.filter(
                covered, lambda pos, i: ~F.get(covered, i + step).eqNullSafe(pos + step)
            )

        return F.zip_with(
            find_boundaries(-1),
            find_boundaries(1),
            lambda first, last: span(first, last + 1),
        )

    positions = F.flatten(
        F.transform(spans, lambda s: F.sequence(s["start"], s["end"] - 1))
    )
    return let(F.sort_array(F.array_distinct(positions)), to_spans)


def covered_length(merged_spans: Column) -> Column:
    """Return the total length of non-overlapping spans."""
    return total(F.transform(merged_spans, lambda s: s["end"] - s["start"]))
