"""Serialize individual WARC records and recover records from corrupt archives."""

import base64
import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain, islice
from typing import NamedTuple

from wagebasket.llm.gzip_members import Archive, GzipMember, SlidingBytes

BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_VERSION_LINE_BYTES = 10
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_FIELD = re.compile(rb"([\w!#$%&'*+.^`|~-]+):([^\r\n]*+(?:\r\n[ \t][^\r\n]*+)*+)\r\n")
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "content-length"}


class MemberPosition(NamedTuple):
    """The position of a record or gap in the decompressed bytes of a multi-entry gzip member."""

    offset: int
    length: int


class Record(NamedTuple):
    """A validated record. If compressed, ``offset`` and ``length`` refer to its gzip member."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes
    unpacked: MemberPosition | None = None

    @property
    def payload(self) -> bytes:
        """The block without its HTTP header, if it has one."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


class Gap(NamedTuple):
    """A byte range outside any valid record, with its first validation failure."""

    offset: int
    length: int
    reason: str
    unpacked: MemberPosition | None = None


class _ReadResult(NamedTuple):
    """The entries read at one offset, their end offset, and any validation failure after them."""

    entries: Iterable[Record | Gap]
    end: int
    failure: str | None = None


class _CorruptionError(Exception):
    """Raised when a record or gzip member fails validation."""


def format_warc_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC 1.1 record, adding its length and block digest and omitting None headers."""
    headers = {
        **headers,
        "WARC-Block-Digest": sha1_label(block),
        "Content-Length": len(block),
    }
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    return "\r\n".join(["WARC/1.1", *fields]).encode() + BLANK_LINE + block + BLANK_LINE


def sha1_label(content: bytes) -> str:
    """Return the SHA-1 digest in the conventional WARC header format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def recover_records(
    data: Archive, start: int = 0, stop: int | None = None
) -> Iterator[Record | Gap]:
    """Yield an archive's valid records and the gaps between them, which together cover every byte.

    Records may be uncompressed or in gzip members. After a validation failure, scanning resumes at
    the next gzip signature or version line. Consecutive failures are merged into one gap.

    A multi-record member, such as an archive compressed as a whole, is streamed and scanned the same
    way, with no size limit. A truncated or corrupt member has no usable checksum, so its records are
    recovered only if they can be decompressed and have a valid block digest.

    Reading begins at ``start``. Gaps end at ``stop``, but records and members are read in full.
    """
    plain_reader = _RecordReader(SlidingBytes.over(data))

    def read_at(offset: int) -> _ReadResult:
        is_compressed = data[offset : offset + len(_GZIP_MAGIC)] == _GZIP_MAGIC
        return (
            _read_member(data, offset) if is_compressed else plain_reader.read(offset)
        )

    return _scan_entries(plain_reader.source, read_at, _RECORD_START, start, stop)


def _scan_entries(
    source: SlidingBytes,
    read_at: Callable[[int], _ReadResult],
    signature: re.Pattern,
    offset: int = 0,
    stop: int | None = None,
) -> Iterator[Record | Gap]:
    stop = source.size if stop is None else stop
    pending_gap = None
    while offset < stop:
        source.release(offset)
        try:
            entries, end, failure = read_at(offset)
        except _CorruptionError as error:
            pending_gap = pending_gap or (offset, str(error))
            offset = source.find(signature, offset + 1, stop, _VERSION_LINE_BYTES)
            continue
        if pending_gap:
            yield Gap(pending_gap[0], offset - pending_gap[0], pending_gap[1])
        yield from entries
        offset = end
        pending_gap = failure and (end, failure)
    if pending_gap and offset > pending_gap[0]:
        yield Gap(pending_gap[0], offset - pending_gap[0], pending_gap[1])


def _read_member(data: Archive, offset: int) -> _ReadResult:
    """Read the records and gaps in the gzip member at ``offset``.

    Decompressing a corrupt member may overrun into later members, so it is treated as ending at its
    last valid record.
    """
    member = GzipMember(data, offset)

    def scan_member(source: SlidingBytes) -> Iterator[Record | Gap]:
        return _scan_entries(
            source, _RecordReader(source, bool(member.failure)).read, _VERSION_LINE
        )

    size, end = member.size, member.end
    if member.failure:
        records = (
            entry
            for entry in scan_member(member.unpacked(size))
            if isinstance(entry, Record)
        )
        if not (
            size := max(
                (record.offset + record.length for record in records), default=0
            )
        ):
            raise _CorruptionError(member.failure)
        end = member.packed_offset(size)
    entries = scan_member(member.unpacked(size))
    lookahead = list(islice(entries, 2))
    if len(lookahead) == 1 and isinstance(lookahead[0], Gap):
        raise _CorruptionError(lookahead[0].reason)

    def with_archive_position(entry: Record | Gap) -> Record | Gap:
        member_position = (
            MemberPosition(entry.offset, entry.length) if len(lookahead) > 1 else None
        )
        return entry._replace(
            offset=offset, length=end - offset, unpacked=member_position
        )

    return _ReadResult(
        map(with_archive_position, chain(lookahead, entries)), end, member.failure
    )


class _RecordReader:
    """Reader for uncompressed records. If ``strict``, each record must have a verifiable digest."""

    def __init__(self, source: SlidingBytes, strict: bool = False):
        self.source, self._strict = source, strict
        # Headers starting at or before this offset are suffixes of a failed one and would also fail.
        self._hopeless_until = -1

    def read(self, offset: int) -> _ReadResult:
        """Parse and validate the record at ``offset``."""
        if not _VERSION_LINE.match(self.source.read(offset, _VERSION_LINE_BYTES)):
            raise _CorruptionError("no version line")
        headers, block_start = self._header(offset + _VERSION_LINE_BYTES)
        length = int(headers["content-length"])
        if self.source.peek(block_start + length, len(BLANK_LINE)) != BLANK_LINE:
            raise _CorruptionError("wrong content length")
        block = self.source.read(block_start, length)
        if not _digest_matches(
            block, headers.get("warc-block-digest", ""), self._strict
        ):
            raise _CorruptionError("wrong block digest")
        end = block_start + length + len(BLANK_LINE)
        return _ReadResult([Record(offset, end - offset, headers, block)], end)

    def _header(self, offset: int) -> tuple[dict[str, str], int]:
        if offset <= self._hopeless_until:
            raise _CorruptionError("malformed header")
        headers, field_offsets = {}, {}
        while line := self.source.match_line(_FIELD, offset):
            name = line[1].decode().lower()
            if name in headers and name in _REQUIRED_FIELDS:
                self._hopeless_until = field_offsets[name]
                raise _CorruptionError("malformed header")
            headers[name], field_offsets[name] = (
                b" ".join(line[2].split()).decode(errors="replace"),
                offset,
            )
            offset += line.end() - line.start()
        self._hopeless_until = offset
        is_complete = (
            _REQUIRED_FIELDS <= headers.keys()
            and self.source.read(offset, 2) == b"\r\n"
        )
        if not (is_complete and re.fullmatch("[0-9]{1,18}", headers["content-length"])):
            raise _CorruptionError("malformed header")
        return headers, offset + 2


def _digest_matches(block: bytes, label: str, strict: bool) -> bool:
    """Verify a base32 or hex digest. Missing digests and unknown algorithms pass unless ``strict``."""
    algorithm, _, expected = label.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return not strict
    digest = hashlib.new(algorithm, block).digest()
    base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
    return expected.rstrip("=") in (digest.hex(), base32_digest)
