"""Tests for PII detection. All addresses and numbers are synthetic test data."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents
from tests.support import assert_same_rows
from wagebasket.llm import queries
from wagebasket.llm.pii import detect_pii, mask_pii, scan_text


def _is_luhn_valid(number: str) -> bool:
    terms = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(number)))
    return sum(term - 9 * (term > 9) for term in terms) % 10 == 0


def _reference_pii_scan(text: str) -> list[tuple]:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }

    def is_valid(kind: str, span: str) -> bool:
        digits = re.sub("[^0-9]", "", span)
        if kind == "ip":
            return max(map(int, span.split("."))) <= 255
        if kind == "card":
            return 16 <= len(digits) <= 19 and _is_luhn_valid(digits)
        return kind == "email" or 8 <= len(digits) <= 15

    matches = (
        (kind, m)
        for kind, pattern in patterns.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


TEXT_FRAGMENTS = [
    *"@@..+- ()a0😀٣\n",
    "b.c",
    "a@b.c",
    "1.2.",
    "255",
    "256",
    "4242",
    "4242 4242",
    "version ",
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=4, max_size=16).map("".join))
def test_base_pii_kinds_match_reference_regexes(text):
    actual = [
        finding[:3] for finding in scan_text(text) if finding.kind in queries.BASE_KINDS
    ]
    assert actual == _reference_pii_scan(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "pay GB82 WEST 1234 5698 7654 32 now",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        (
            "BE68 5390 0754 7034 THEN DE89370400440532013001",
            [("iban", "BE68 5390 0754 7034")],
        ),
        (
            "to gb82 west 1234 5698 7654 32 from here",
            [("iban", "gb82 west 1234 5698 7654 32")],
        ),
        ("card 4111 1111 1111 1111 12/27", [("run_on_card", "4111 1111 1111 1111")]),
        ("card 4111 1111 1111 1112 12/27", []),
        ("rows 4111 1111 1111 1111 12/27", []),
        ("via fe80::1 and 2010::12, face::add", [("ipv6", "fe80::1")]),
        ("4242 4242 4242 4241 and 1.2.3.256", []),
        ("Amex card 3782 822463 10005", [("short_card", "3782 822463 10005")]),
        ("about 3782 822463 10005", []),
        ("Call (030) 555-01234.", [("local_phone", "(030) 555-01234")]),
        ("Call +49 30 5550 1234.", [("phone", "+49 30 5550 1234")]),
        ("call about order 555-01234", []),
        ("the hotel has 555-01234", []),
        ("219-09-9999 is my SSN", [("ssn", "219-09-9999")]),
        ("SSN 000-09-9999", []),
        (
            "from 2001:db8::8a2e:370:7334, at 2010:12:30",
            [("ipv6", "2001:db8::8a2e:370:7334")],
        ),
    ],
)
def test_detection_uses_checksums_and_context(text, expected):
    assert [
        (finding.kind, text[finding.start : finding.end]) for finding in scan_text(text)
    ] == expected


def test_context_words_adjust_confidence_score():
    scores = [
        scan_text(f"{word} 192.0.2.1")[0].score for word in ("version", "at", "Server")
    ]
    assert scores == [0.5, 0.7, 1.0]


@pytest.mark.parametrize(
    "piece", ["a", "1", "1.", "a@", "+1(", "1 ", "AB12 ", "(1", "4111 "]
)
def test_scans_repetitive_input_in_linear_time(piece):
    start = time.process_time()
    scan_text(piece * (100_000 // len(piece)) + "@")
    assert time.process_time() - start < 10


def test_spans_digests_and_masking_on_edge_case_rows(spark, tmp_path):
    text = "😀 192.0.2.1 a@192.0.2.7"
    spans = "email:12:23,ip:2:11,ip:14:23"
    rows = [
        (1, text),
        (1, text),
        (None, None),
        (2, ""),
        (3, "x " * 10**6 + "SSN 219-09-9999"),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    digest, empty_digest = (
        hashlib.sha256(value.encode()).hexdigest() for value in (spans, "")
    )
    assert_same_rows(
        queries.personal_data(spark, str(tmp_path)),
        [(1, 1, 2, 0, 0, digest, spans)] * 2
        + [(doc_id, 0, 0, 0, 0, empty_digest, "") for doc_id in (None, 2)]
        + [(3, 0, 0, 0, 0, empty_digest, "ssn:2000004:2000015")],
    )
    masked = mask_pii(documents(spark, rows[1:3]))
    assert_same_rows(masked, [(1, "😀 [IP] [EMAIL]"), (None, "")])
    assert detect_pii(documents(spark, [])).isEmpty()
