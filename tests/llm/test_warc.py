"""WARC archive writing and recovery. All corruption in these tests is injected deliberately."""

import gzip
import hashlib
import http.client
import time
import tracemalloc
import zlib
from collections import Counter
from itertools import accumulate
from random import Random
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import with_clashing_columns
from tests.support import assert_same_rows
from wagebasket.llm import gzip_members, queries
from wagebasket.llm.warc import read_archives, write_archives
from wagebasket.llm.warc_ranges import resolve_ranges
from wagebasket.llm.warc_records import Gap, Record, format_warc_record, recover_records

BLOCKS = [
    b"",
    b"first",
    b"WARC/1.1\r\n\r\n\x1f\x8b\x08",
    Random(0).randbytes(300),
    b"last\r\n\r\n",
]


def _make_record(block: bytes) -> bytes:
    return format_warc_record(
        {"WARC-Type": "resource", "WARC-Record-ID": "<urn:test>"}, block
    )


def _make_pages(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return with_clashing_columns(pages)


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
@settings(max_examples=400, deadline=None)
@given(st.floats(0, 1), st.integers(0, 200), st.binary(max_size=20))
def test_recovers_intact_records_and_accounts_for_every_byte(
    pack, cut_ratio, num_deleted, inserted
):
    chunks = [pack(_make_record(block)) for block in BLOCKS]
    archive = b"".join(chunks)
    ends = list(accumulate(map(len, chunks)))
    cut = int(cut_ratio * len(archive))
    damaged = archive[:cut] + inserted + archive[cut + num_deleted :]

    entries = list(recover_records(damaged))
    bounds = [0, *accumulate(entry.length for entry in entries)]
    assert [*(entry.offset for entry in entries), len(damaged)] == bounds
    spans = zip(BLOCKS, [0, *ends], ends)
    intact = {
        block for block, start, end in spans if end <= cut or start >= cut + num_deleted
    }
    assert (
        intact
        <= {entry.block for entry in entries if isinstance(entry, Record)}
        <= {*BLOCKS}
    )


@pytest.mark.parametrize(
    "damaged, reason",
    [
        (b"noise", "no version line"),
        (_make_record(b"abc")[:40], "malformed header"),
        (_make_record(b"abc").replace(b"Length: 3", b"Length: x"), "malformed header"),
        (
            _make_record(b"abc").replace(b"Length: 3", b"Length: 9999"),
            "wrong content length",
        ),
        (_make_record(b"abc").replace(b"abc", b"abd"), "wrong block digest"),
        (
            gzip.compress(_make_record(b"abc"), 0).replace(b"WARC/", b"WARK/"),
            "corrupt gzip member",
        ),
        (gzip.compress(b"no record"), "no version line"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_reports_failure_reason(damaged, reason):
    good = _make_record(b"good")
    before, gap, after = recover_records(good + damaged + good)
    assert before.block == after.block == b"good" and gap == Gap(
        len(good), len(damaged), reason
    )


def test_corrupt_record_does_not_affect_rest_of_gzip_member(spark, tmp_path):
    good = _make_record(b"good")
    bad = _make_record(b"abc").replace(b"abc", b"abd")
    multi_record = gzip.compress(good + bad + good)
    single_record = gzip.compress(good)
    (tmp_path / "whole.warc.gz").write_bytes(multi_record + single_record)
    entries = (
        read_archives(spark, str(tmp_path)).orderBy("offset", "unpacked").collect()
    )
    assert [(e.offset, e.length, e.payload, e.damage, e.unpacked) for e in entries] == [
        (0, len(multi_record), b"good", None, (0, len(good))),
        (0, len(multi_record), None, "wrong block digest", (len(good), len(bad))),
        (0, len(multi_record), b"good", None, (len(good + bad), len(good))),
        (len(multi_record), len(single_record), b"good", None, None),
    ]


@pytest.mark.parametrize("follows", [0, 300])
def test_truncated_member_yields_records_before_truncation(follows):
    rng = Random(1)
    blocks = [rng.randbytes(500).hex().encode() for _ in range(200 + follows)]
    member = gzip.compress(b"".join(map(_make_record, blocks[:200])))
    trailing_members = b"".join(
        gzip.compress(_make_record(block)) for block in blocks[200:]
    )
    entries = list(recover_records(member[: len(member) // 2] + trailing_members))
    recovered = [entry.block for entry in entries if isinstance(entry, Record)]
    num_leading = len(recovered) - follows
    assert 80 <= num_leading <= 100 and recovered == blocks[:num_leading] + blocks[200:]
    assert (
        entries[num_leading].reason
        == f"{'corrupt' if follows else 'truncated'} gzip member"
    )


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize(
    "rest, lost", [(b"", 8), (_make_record(BLOCKS[3]), 100)], ids=["sum", "cut"]
)
def test_single_intact_record_before_corruption_is_recovered_once(level, rest, lost):
    damaged = gzip.compress(_make_record(b"intact") + rest, level)[:-lost] + bytes(8)
    intact, gap, after = recover_records(
        damaged + gzip.compress(_make_record(b"after"))
    )
    assert (intact.block, after.block) == (
        b"intact",
        b"after",
    ) and "gzip member" in gap.reason
    assert (gap.offset, gap.offset + gap.length) == (intact.length, len(damaged))


def test_600_mib_member_is_read_in_bounded_memory_despite_invalid_length():
    compressor = zlib.compressobj(1, wbits=31)
    record = _make_record(bytes(2**20))
    damaged = _make_record(b"abc").replace(b"Length: 3", b"Length: 500000000")
    archive = (
        b"".join(map(compressor.compress, [damaged, *[record] * 600]))
        + compressor.flush()
    )
    tracemalloc.start()
    type_counts = Counter(type(entry) for entry in recover_records(archive))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert type_counts == {Gap: 1, Record: 600} and peak < 64 * 2**20


@settings(max_examples=300, deadline=None)
@given(st.floats(0, 1), st.integers(0, 200), st.integers(0, 30), st.integers(1, 60))
def test_chunked_read_matches_in_memory_read(
    cut_ratio, num_deleted, num_truncated, chunk_bytes
):
    data = b"".join(map(_make_record, BLOCKS)).replace(b"resource", b"folded\r\n type")
    cut = int(cut_ratio * len(data))
    archive = gzip.compress(data[:cut] + data[cut + num_deleted :])[
        : -num_truncated or None
    ]
    expected = list(recover_records(archive))
    with patch.object(gzip_members, "PIECE_BYTES", chunk_bytes):
        assert list(recover_records(archive)) == expected


@pytest.mark.parametrize("name", [b"Note", b"WARC-Type"])
def test_corrupt_header_with_many_version_lines_is_scanned_in_linear_time(name):
    damaged = b"WARC/1.1\r\n" + (name + b": WARC/1.1\r\n") * 100_000 + b"?"
    start = time.process_time()
    gap, record = recover_records(damaged + _make_record(b"good"))
    assert (gap.length, record.block) == (len(damaged), b"good")
    assert time.process_time() - start < 10


@settings(max_examples=400, deadline=None)
@given(st.randoms(use_true_random=True), st.integers(20, 900), st.integers(0, 200))
def test_range_reads_match_sequential_read(
    tmp_path_factory, rng, range_bytes, num_deleted
):
    """Some payloads embed valid records, which look top-level to a reader starting mid-payload."""
    nested = [_make_record(b"inner") * 3, gzip.compress(_make_record(b"inner")) * 3]
    encoders = [bytes, gzip.compress, lambda record: gzip.compress(record * 2, 0)]
    chunks = [
        rng.choice(encoders)(_make_record(block))
        for block in [*BLOCKS, *nested, *nested]
    ]
    data = b"".join(rng.sample([*chunks, gzip.compress(b"") * 3], len(chunks) + 1))
    cut = rng.randrange(len(data))
    archive = data[:cut] + data[cut + num_deleted :]
    file = tmp_path_factory.getbasetemp() / "cut.warc"
    file.write_bytes(archive)

    def split_records_and_lost_bytes(entries: list) -> tuple[list, list]:
        gaps = [
            entry for entry in entries if isinstance(entry, Gap) and not entry.unpacked
        ]
        lost_bytes = [
            pos for gap in gaps for pos in range(gap.offset, gap.offset + gap.length)
        ]
        return [entry for entry in entries if entry not in gaps], lost_bytes

    def scan_extents(ranges: list) -> list:
        return [(byte_range, *byte_range.extent()) for byte_range in ranges]

    with patch.object(gzip_members, "PIECE_BYTES", 64):
        ranges = resolve_ranges({str(file): len(archive)}, range_bytes, scan_extents)
        actual = [entry for byte_range in ranges for entry in byte_range.entries()]
    assert split_records_and_lost_bytes(actual) == split_records_and_lost_bytes(
        list(recover_records(archive))
    )


def test_archive_over_2_gb_is_split_across_tasks_alongside_small_archive(
    spark, tmp_path
):
    first, last = (gzip.compress(_make_record(block)) for block in (b"first", b"last"))
    (tmp_path / "small.warc").write_bytes(_make_record(b"small"))
    with open(tmp_path / "100% large.warc.gz", "wb") as sparse_file:
        sparse_file.write(first)
        sparse_file.seek(2**31 - 10)
        sparse_file.write(last)
    entries = read_archives(spark, str(tmp_path), range_bytes=2**28)
    rows = entries.selectExpr("*", "spark_partition_id() AS task").collect()
    gaps = [row for row in rows if row.damage]
    assert sorted(row.payload for row in rows if not row.damage) == [
        b"first",
        b"last",
        b"small",
    ]
    assert sum(gap.length for gap in gaps) == 2**31 - 10 - len(first)
    assert len({gap.task for gap in gaps}) == 8


def test_archived_pages_match_reference_parser(spark, small, tmp_path):
    result = queries.archived_pages(spark, small, f"{tmp_path}/out")
    expected = []
    for file in tmp_path.glob("out/*.warc.gz"):
        with gzip.open(file) as stream:
            while stream.readline():
                headers = http.client.parse_headers(stream)
                block = stream.read(int(headers["Content-Length"]) + 4)[:-4]
                payload = block.partition(b"\r\n\r\n")[2]
                digest = hashlib.sha1(payload).hexdigest()
                expected.append(
                    (
                        int(headers["Page-ID"]),
                        len(payload),
                        digest,
                        headers["WARC-Type"],
                    )
                )
    assert len(expected) == queries.read_table(spark, small, "pages").count()
    assert_same_rows(result.drop("refers_to"), expected)


def test_truncated_member_drops_records_without_digest():
    no_digest_record = _make_record(b"text").replace(b"WARC-Block-Digest", b"Note")
    member = gzip.compress(no_digest_record * 3)
    assert [entry.block for entry in recover_records(member)] == [b"text"] * 3
    assert list(recover_records(member[:-3])) == [
        Gap(0, len(member) - 3, "truncated gzip member")
    ]


def test_large_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path):
    large = "é" * 500
    small = "x" * 999
    huge = "y" * 2**24
    cases = [
        (1, large, 5),
        (5, large, None),
        (2, large, 5),
        (2, large, 5),
        (None, large, None),
    ]
    cases += [
        (3, small, None),
        (4, small, None),
        (6, None, None),
        (7, "", None),
        (8, huge, None),
    ]
    urls = [None, "", "http://example.org/ž \r\nWARC-Type: forged"] * 4
    rows = [(page_id, url, html) for (page_id, html, _), url in zip(cases, urls)]
    _make_pages(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    expected = []
    for page_id, html, refers_to in cases:
        payload = (html or "").encode()
        warc_type = "revisit" if refers_to else "response"
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                warc_type,
                refers_to,
            )
        )
    assert_same_rows(
        queries.archived_pages(spark, str(tmp_path), f"{tmp_path}/out"), expected
    )

    decompressed = b"".join(
        gzip.decompress(f.read_bytes()) for f in tmp_path.glob("out/*.warc.gz")
    )
    assert (
        decompressed.count(b"WARC/1.1\r\n") == len(cases)
        and decompressed.count(large.encode()) == 2
    )


def test_read_archives_reports_gaps_and_recovers_subsequent_records(spark, tmp_path):
    pages = _make_pages(
        spark, [(n, "http://example.org/", f"page {n}") for n in range(30)]
    )
    write_archives(pages.coalesce(1), f"{tmp_path}/written", archive_bytes=4000)
    (tmp_path / "empty.warc").touch()
    files = sorted(tmp_path.glob("written/*.warc.gz"))
    for file in files:
        (tmp_path / file.name).write_bytes(file.read_bytes()[7:-3])
    damage_counts = read_archives(spark, str(tmp_path)).groupBy("damage").count()
    gaps = [
        (reason, len(files)) for reason in ("no version line", "truncated gzip member")
    ]
    assert len(files) > 1
    assert_same_rows(damage_counts, [(None, 30 - len(files)), *gaps])


def test_archives_stay_near_target_size_when_records_exceed_chunk_size(spark, tmp_path):
    rng = Random(2)
    htmls = [rng.randbytes(rng.choice([2000, 300_000])).hex() for _ in range(30)]
    pages = _make_pages(spark, [(n, None, html) for n, html in enumerate(htmls)])
    write_archives(pages.coalesce(1), f"{tmp_path}/out", archive_bytes=2**20)
    _, *full_sizes = sorted(
        file.stat().st_size for file in tmp_path.glob("out/*.warc.gz")
    )
    assert len(full_sizes) > 1 and all(
        2**20 <= size < 2**20 + 400_000 for size in full_sizes
    )
    payloads = [
        entry.payload for entry in read_archives(spark, f"{tmp_path}/out").collect()
    ]
    assert sorted(payloads) == sorted(html.encode() for html in htmls)


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(_make_pages(spark, []), f"{tmp_path}/out")
    assert read_archives(spark, f"{tmp_path}/out").isEmpty()
