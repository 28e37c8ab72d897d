"""Detect and mask personally identifiable information (PII).

Patterns find candidate spans, checksums or range checks validate them, and context words adjust
their confidence scores. Distinctive formats, such as email addresses, have base scores high enough
to meet the default threshold in any context. Ambiguous formats, such as phone numbers without a
country code, require a supporting context word. All patterns run in linear time.
"""

import ipaddress
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from string import ascii_letters, digits
from typing import NamedTuple

from pyspark.sql import DataFrame

from wagebasket.llm.batches import map_column
from wagebasket.llm.expressions import text_or_empty

MIN_SCORE = 0.5
CONTEXT_BEFORE, CONTEXT_AFTER = 48, 24
CONTEXT_GAIN, CONTEXT_LOSS = 0.35, 0.2

# Context keywords for each PII type, in English, German, French and Spanish.
CONTEXT_WORDS = {
    "email": "email mail mailto contact write kontakt courriel correo",
    "ip": "ip ipv4 ipv6 address host server client login adresse dirección",
    "card": "card credit debit visa mastercard amex diners karte kreditkarte carte tarjeta",
    "phone": "phone telephone tel call mobile cell fax telefon handy téléphone teléfono móvil",
    "iban": "iban account bank transfer konto compte virement cuenta",
    "ssn": "ssn social taxpayer",
}

# Keywords suggesting that a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "version release build order invoice serial isbn sku tracking".split()
)

# IBAN length by country code for the larger European countries.
IBAN_LENGTHS = {
    **{"AT": 20, "BE": 16, "BG": 22, "CH": 21, "CZ": 24, "DE": 22, "DK": 18, "ES": 24},
    **{"FI": 18, "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IT": 27},
    **{"NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "SE": 24, "SK": 24, "TR": 26},
}


class Finding(NamedTuple):
    """A PII match from code point offset ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """The candidate finder, validator, base score and context keyword group for one PII type."""

    kind: str
    propose: Callable[[str], Iterable[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    context: str


def detect_pii(
    docs: DataFrame, min_score: float = MIN_SCORE, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the PII ``findings`` in each row's full ``text``.

    Findings are sorted by kind, in :data:`RECOGNIZERS` order, then by position. Findings of the
    same kind never overlap, but those of different kinds may.

    Null or empty texts have no findings. Rows are processed independently, so duplicate rows and
    null ids pass through. Other columns are ignored, and empty input produces empty output.
    """

    def detect_batch(texts: list[str]) -> Iterator[tuple]:
        return ((scan_text(text, min_score),) for text in texts)

    result_schema = (
        "findings array<struct<kind: string, start: long, end: long, score: double>>"
    )
    return map_column(docs, keep, text_or_empty(), detect_batch, result_schema)


def mask_pii(
    docs: DataFrame, min_score: float = MIN_SCORE, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and ``text`` with PII replaced by placeholders like ``[EMAIL]``.

    Overlapping findings share one placeholder, taken from the earliest finding (the longest on
    ties). Null texts become empty strings.
    """

    def mask_batch(texts: list[str]) -> Iterator[tuple]:
        for text in texts:
            parts, offset = [], 0
            for finding in sorted(
                scan_text(text, min_score), key=lambda x: (x.start, -x.end)
            ):
                if finding.start >= offset:
                    parts += [text[offset : finding.start], f"[{finding.kind.upper()}]"]
                offset = max(offset, finding.end)
            yield ("".join(parts) + text[offset:],)

    return map_column(docs, keep, text_or_empty(), mask_batch, "text string")


def scan_text(text: str, min_score: float = MIN_SCORE) -> list[Finding]:
    """Return the PII findings in ``text`` that score at least ``min_score``."""
    if not any(char in text for char in "@" + digits):
        return []
    valid_findings = (
        Finding(recognizer.kind, start, end, _score_match(recognizer, text, start, end))
        for recognizer in RECOGNIZERS
        for start, end in recognizer.propose(text)
        if recognizer.confirm(text[start:end])
    )
    return [finding for finding in valid_findings if finding.score >= min_score]


def passes_luhn(number: str) -> bool:
    """Return whether a digit string passes the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Return whether an IBAN has a valid length and mod-97 checksum."""
    compact = account.replace(" ", "")
    as_number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(as_number) % 97 == 1


def _score_match(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    before = _WORD.finditer(text, max(start - CONTEXT_BEFORE, 0), start)
    after = _WORD.finditer(text, end, end + CONTEXT_AFTER + 1)
    nearby_words = {
        word[0].lower()
        for word in (*before, *after)
        if word.end() <= end + CONTEXT_AFTER
    }
    has_positive = not nearby_words.isdisjoint(
        CONTEXT_WORDS[recognizer.context].split()
    )
    has_negative = not nearby_words.isdisjoint(NEGATIVE_CONTEXT_WORDS)
    return round(
        min(
            recognizer.score
            + CONTEXT_GAIN * has_positive
            - CONTEXT_LOSS * has_negative,
            1.0,
        ),
        2,
    )


def _regex_span_finder(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning left from each domain, avoiding work on words without ``@``."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(ascii_letters + digits + "._%+-")
        )
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def _find_iban_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield candidate IBAN spans.

    A match containing spaces may include the words after the IBAN, so trailing groups are dropped
    until the candidate is valid or only one group remains.
    """
    offset = 0
    while match := _IBAN.search(text, offset):
        start = match.start() - 2
        candidate = text[start : match.end()]
        while " " in candidate and not _is_iban(candidate):
            candidate = candidate.rpartition(" ")[0]
        offset = start + len(candidate)
        yield start, offset


def _is_iban(span: str) -> bool:
    """Validate an IBAN. Lowercase values resemble hex ids, so must match their country's length."""
    expected_length = IBAN_LENGTHS.get(span[:2].upper())
    return (
        span.isupper() or len(span.replace(" ", "")) == expected_length
    ) and passes_mod_97(span)


def _find_embedded_card_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield 16-digit candidates within longer digit sequences that aren't valid card numbers.

    This handles cases such as a card number followed by an expiry date.
    """
    for start, end in _regex_span_finder(_CARD)(text):
        if end - start <= 16 or _card_validator(16, 19)(text[start:end]):
            continue
        while match := _EMBEDDED_CARD.search(text, start, end):
            yield match.span()
            start = (
                match.end()
                if passes_luhn(_extract_digits(match[0]))
                else match.start() + 1
            )


def _extract_digits(span: str) -> str:
    return re.sub("[^0-9]", "", span)


def _card_validator(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda span: min_digits <= len(
        n := _extract_digits(span)
    ) <= max_digits and passes_luhn(n)


def _is_phone(span: str) -> bool:
    return 8 <= len(_extract_digits(span)) <= 15


def _is_ipv4(span: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in span.split("."))


def _is_ipv6(span: str) -> bool:
    try:
        ipaddress.IPv6Address(span)
    except ValueError:
        return False
    return (span.count(":") > 2 or not span[:4].isdigit()) and bool(
        _extract_digits(span)
    )


def _is_ssn(span: str) -> bool:
    area, group, serial = map(int, span.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


_WORD = re.compile(r"\b\w+")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")

# Each pattern puts a plain character class before any lookbehind, so the regex engine can quickly
# skip text that can't start a match.
_IBAN = re.compile(
    r"[0-9](?<=\b[A-Za-z]{2}.)[0-9](?: ?[A-Za-z0-9]{4}){2,7}(?: ?[A-Za-z0-9]{1,3})?\b"
)
_EMBEDDED_CARD = re.compile(
    r"[2-6](?<![0-9].)[0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])"
)
_IPV4 = r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[ -]?[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_IPV6 = r"[23fF](?<![\w:].)[0-9a-fA-F]{3}(?::{1,2}[0-9a-fA-F]{1,4}){1,7}(?!\w|:\w)"
_SSN = r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!\w|-[0-9])"
_LOCAL_PHONE = r"[(0-9](?<![\w+()./-].)(?<![0-9)] .)(?:\)?[ ./-]?[0-9])++(?!\w)"

RECOGNIZERS = (
    Recognizer("email", _find_email_spans, bool, 0.9, "email"),
    Recognizer("ip", _regex_span_finder(_IPV4), _is_ipv4, 0.7, "ip"),
    Recognizer("card", _regex_span_finder(_CARD), _card_validator(16, 19), 0.8, "card"),
    Recognizer("phone", _regex_span_finder(_PHONE), _is_phone, 0.75, "phone"),
    Recognizer("iban", _find_iban_spans, passes_mod_97, 0.85, "iban"),
    Recognizer("ipv6", _regex_span_finder(_IPV6), _is_ipv6, 0.6, "ip"),
    Recognizer(
        "short_card", _regex_span_finder(_CARD), _card_validator(13, 15), 0.3, "card"
    ),
    Recognizer(
        "run_on_card", _find_embedded_card_spans, _card_validator(16, 16), 0.4, "card"
    ),
    Recognizer("ssn", _regex_span_finder(_SSN), _is_ssn, 0.4, "ssn"),
    Recognizer(
        "local_phone", _regex_span_finder(_LOCAL_PHONE), _is_phone, 0.25, "phone"
    ),
)
