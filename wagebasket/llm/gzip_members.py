"""Stream files and gzip members of any size, intact or corrupt, without loading them in full."""

import copy
import re
import zlib

import pyarrow as pa

# Approximate number of decompressed bytes buffered at a time, unless a single record is longer.
PIECE_BYTES = 2**22

_FEED_BYTES = 2**13

# Maximum number of bytes the decoder may have consumed beyond those it needed.
_READ_AHEAD_BYTES = 8

_UNFOLDED_LINE_END = re.compile(rb"\n[^ \t]")


class FileBytes:
    """An open file that can be sliced like bytes, buffering one chunk at a time."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._start = 0
        self._held = b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, span: slice) -> bytes:
        start, stop, _ = span.indices(self._size)
        if start >= stop:
            return b""
        if start < self._start or stop > self._start + len(self._held):
            length = min(max(stop - start, PIECE_BYTES), self._size - start)
            self._start, self._held = start, self._file.read_at(length, start)
        return self._held[start - self._start : stop - self._start]


Archive = bytes | FileBytes


class _Cursor:
    """A reader over an archive's raw bytes, with the same methods as :class:`_Inflater`."""

    def __init__(self, data: Archive):
        self._data, self._at = data, 0

    def read(self, length: int) -> bytes:
        self._at += length
        return self._data[self._at - length : self._at]

    def skip(self, length: int) -> None:
        self._at += length

    def fork(self) -> "_Cursor":
        return copy.copy(self)


class _Inflater:
    """Decompresses the gzip member at offset ``at``, advancing the offset as it reads.

    A zlib call that hits corrupt data returns no output, so from ``corruption_offset`` onwards the
    input is fed one byte at a time.
    """

    def __init__(self, data: Archive, at: int, corruption_offset: int | None = None):
        self._data = data
        self.at = at
        self._damage_near = corruption_offset
        self._decoder = zlib.decompressobj(wbits=31)
        self.failure = None

    def read(self, length: int) -> bytes:
        """Read the next ``length`` bytes, or fewer if the member ends or is corrupt."""
        chunks = []
        while length and not self._decoder.eof and not self.failure:
            safe_length = (
                _FEED_BYTES
                if self._damage_near is None
                else self._damage_near - self.at
            )
            compressed = self._data[
                self.at : self.at + min(max(safe_length, 1), _FEED_BYTES)
            ]
            try:
                chunks.append(self._decoder.decompress(compressed, length))
            except zlib.error:
                self.failure = "corrupt gzip member"
                break
            self.at += len(compressed) - len(
                self._decoder.unused_data or self._decoder.unconsumed_tail
            )
            length -= len(chunks[-1])
            if not (compressed or chunks[-1] or self._decoder.eof):
                self.failure = "truncated gzip member"
        return b"".join(chunks)

    def skip(self, length: int) -> None:
        """Decompress and discard ``length`` bytes."""
        for skipped in range(0, length, PIECE_BYTES):
            self.read(min(PIECE_BYTES, length - skipped))

    def fork(self) -> "_Inflater":
        """Return an independent copy of this inflater at its current position."""
        clone = copy.copy(self)
        clone._decoder = self._decoder.copy()
        return clone


class SlidingBytes:
    """A forward-only view of ``size`` bytes: an initial ``buffer``, refilled from ``reader``."""

    def __init__(
        self,
        buffer: bytes,
        size: int | None = None,
        reader: _Inflater | _Cursor | None = None,
    ):
        self._held = buffer
        self._start = 0
        self._rest = reader
        self.size = len(buffer) if size is None else size

    @classmethod
    def over(cls, data: Archive) -> "SlidingBytes":
        """Create a view of an archive's raw bytes, whether or not they are compressed."""
        return cls(b"", len(data), _Cursor(data))

    def read(self, at: int, length: int) -> bytes:
        """Read up to ``length`` bytes starting at offset ``at``."""
        if self._rest and at + length > self._end:
            self._extend(at + length - self._end)
        return self._held[at - self._start : at - self._start + length]

    def peek(self, at: int, length: int) -> bytes:
        """Like :meth:`read`, but avoid buffering up to a distant offset from a corrupt length."""
        if at + length > self.size:
            return b""
        if not self._rest or at <= self._end + PIECE_BYTES:
            return self.read(at, length)
        lookahead = self._rest.fork()
        lookahead.skip(at - self._end)
        return lookahead.read(length)

    def match_line(self, pattern: re.Pattern, at: int) -> re.Match | None:
        """Match ``pattern`` against the line at ``at``, including its folded continuation lines."""
        while self._rest and not _UNFOLDED_LINE_END.search(
            self._held, at - self._start
        ):
            if not self._extend(len(self._held)):
                break
        return pattern.match(self._held, at - self._start)

    def find(
        self, pattern: re.Pattern, at: int, stop: int, max_match_length: int
    ) -> int:
        """Return the offset of the next match, or else ``stop``. Earlier bytes may be released."""
        while not (match := pattern.search(self._held, at - self._start)):
            at = max(at, self._end - max_match_length)
            self.release(at)
            if at >= stop or not self._extend(0):
                return stop
        return min(self._start + match.start(), stop)

    def release(self, at: int) -> None:
        """Allow the bytes before ``at`` to be discarded. They must not be read again."""
        if self._rest and (at > self._end or at - self._start > PIECE_BYTES):
            self._rest.skip(max(at - self._end, 0))
            self._held, self._start = self._held[at - self._start :], at

    @property
    def _end(self) -> int:
        return self._start + len(self._held)

    def _extend(self, length: int) -> bool:
        chunk = self._rest and self._rest.read(
            min(max(length, PIECE_BYTES), self.size - self._end)
        )
        self._held += chunk or b""
        return bool(chunk)


class GzipMember:
    """The gzip member at offset ``at``, measured by decompressing it once.

    ``size`` is its decompressed size and ``end`` is its end offset in the archive. If it is
    truncated or corrupt, ``end`` is where decompression stopped and ``failure`` gives the reason.
    """

    def __init__(self, data: Archive, at: int):
        self._data = data
        self._at = at
        self._damage_near = None
        self._measure()
        if self.failure and self.end < len(data):
            self._damage_near = self.end
            self._measure()

    def unpacked(self, size: int) -> SlidingBytes:
        """Return the first ``size`` bytes. Only large members are decompressed a second time."""
        if size <= len(self._head):
            return SlidingBytes(self._head[:size])
        return SlidingBytes(b"", size, self._inflater())

    def packed_offset(self, size: int) -> int:
        """Return an archive offset just before the end of the first ``size`` decompressed bytes."""
        inflater = self._inflater()
        inflater.skip(size - 1)
        return inflater.at - _READ_AHEAD_BYTES

    def _inflater(self) -> _Inflater:
        return _Inflater(self._data, self._at, self._damage_near)

    def _measure(self) -> None:
        inflater = self._inflater()
        self._head = inflater.read(PIECE_BYTES)
        self.size = len(self._head)
        while chunk := inflater.read(PIECE_BYTES):
            self.size += len(chunk)
        self.end, self.failure = inflater.at, inflater.failure
