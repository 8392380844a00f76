"""Test WARC parsing and revisit resolution. All records, URLs and corrupt files are synthetic."""

import gzip
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tarmac.llm.revisits import canonical_url, resolve_revisits
from tarmac.llm.warc import parse_records, read_warc
from tests.llm.corpus import table

NOT_MODIFIED = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def record(name, kind, url, minute, block, *fields):
    date = (
        "garbled"
        if minute is None
        else f"{datetime(2024, 1, 1) + timedelta(minutes=minute):%Y-%m-%dT%H:%M:%SZ}"
    )
    header_lines = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: {name}",
        f"warc-date: {date}",
        *fields,
    ]
    header_lines += [f"WARC-Target-URI: {url}", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(header_lines).encode() + block + b"\r\n\r\n"


def http(status, *headers, body=b""):
    return "\r\n".join([f"HTTP/1.1 {status} Reason", *headers, "", ""]).encode() + body


def response(name, url, minute, *headers):
    return record(
        name, "response", url, minute, http(200, *headers, body=name.encode())
    )


def revisit(name, url, minute, *headers):
    return record(name, "revisit", url, minute, http(304, *headers), NOT_MODIFIED)


def resolved(spark, records):
    parsed = parse_records(
        table(
            spark, [(raw_record,) for raw_record in records], "record binary"
        ).repartition(3)
    )
    conflicting_columns = dict.fromkeys(["row_id", "original", "instant"], F.lit(0))
    return resolve_revisits(parsed.withColumns(conflicting_columns)).collect()


def test_canonical_urls(spark):
    urls = {
        "HTTPS://user:pw@WWW.Example.com:443/A/b?z=1&utm_source=x&a=2#top": "example.com/A/b?a=2&z=1",
        " http://example.com. ": "example.com/",
        "http://example.com:8080?gclid=1": "example.com:8080/",
        "http://m.example.com/a/?to=x@y/z?": "m.example.com/a/?to=x@y/z?",
        "": None,
        None: None,
    }
    df = table(spark, [(url,) for url in urls], "url string")
    assert dict(df.select("url", canonical_url(F.col("url"))).collect()) == urls


def test_resolution_handles_cache_validators_ties_and_edge_cases(spark):
    etag_url = "http://example.com/tagged"
    last_modified_url = "http://example.com/dated"
    records = [
        response("old", etag_url, 0, 'ETag: "1"'),
        *[
            response(
                "new",
                "<https://www.example.com/tagged#x>",
                10,
                'etag: "2"',
                "Last-Modified: Monday",
            )
        ]
        * 2,
        response("loses the tie", etag_url, 10, 'ETag: "3"'),
        record(
            "cut",
            "response",
            etag_url,
            11,
            http(200, 'ETag: "4"'),
            "WARC-Truncated: length",
        ),
        record("error", "response", etag_url, 12, http(500)),
        record(
            "other profile",
            "revisit",
            etag_url,
            13,
            http(200),
            "WARC-Profile: identical-payload-digest",
        ),
        response("weak", last_modified_url, 0, "Last-Modified: Monday", 'ETag: W/"5"'),
        *[revisit("strong tag", etag_url, 5000, 'ETag: "2"')] * 2,
        revisit("weak tag", etag_url, 20, 'ETag: W/"2"'),
        revisit("tag beats date", etag_url, 20, 'ETag: "1"', "Last-Modified: Monday"),
        revisit("same instant", etag_url, 10, 'ETag: "1"'),
        revisit("strong against weak", last_modified_url, 1, 'ETag: "5"'),
        revisit("other date", last_modified_url, 1, "Last-Modified: Friday"),
        record(
            "plain 304",
            "response",
            last_modified_url,
            1,
            http(304, "Last-Modified: Monday"),
        ),
        record("no block", "revisit", last_modified_url, 1, b"", NOT_MODIFIED),
        revisit("too early", etag_url, -1),
        revisit("no time", etag_url, None),
        revisit("no url", "", 20),
        *(None, b"", b"\xff\xfe junk"),
    ]
    rows = resolved(spark, records)
    assert len(rows) == 12
    assert {
        row.record_id: (row.resolution, row.original_id, row.payload) for row in rows
    } == {
        "strong tag": ("resolved", "new", b"new"),
        "weak tag": ("resolved", "new", b"new"),
        "tag beats date": ("validator_mismatch", "new", None),
        "same instant": ("resolved", "old", b"old"),
        "strong against weak": ("validator_mismatch", "weak", None),
        "other date": ("validator_mismatch", "weak", None),
        "plain 304": ("resolved", "weak", b"weak"),
        "no block": ("unverified", "weak", b"weak"),
        **dict.fromkeys(
            ["too early", "no time", "no url"], ("no_original", None, None)
        ),
    }


def test_only_permitted_headers_are_merged(spark):
    stored_headers = [
        "Content-Length: 4",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "X-Hop: old",
        "Link: one,\r\n\ttwo",
    ]
    new_headers = [
        "content-length: 0",
        "Content-Encoding: br",
        "set-cookie: c",
        "Age:5",
    ]
    new_headers += ["Connection: close, X-Hop", "X-Hop: new"]
    (row,) = resolved(
        spark,
        [
            response("page", "http://a/", 0, *stored_headers),
            revisit("again", "http://a/", 1, *new_headers),
        ],
    )
    assert row.status == 200
    assert [f"{name}: {value}" for name, value in row.headers] == [
        *(
            "Content-Length: 4",
            "X-Hop: old",
            "Link: one, two",
            "set-cookie: c",
            "Age: 5",
        )
    ]


def test_as_of_join_matches_brute_force_on_skewed_urls(spark):
    rng = random.Random(0)
    urls = [f"http://{host}/" for host in rng.choices("aaabcd", k=900)]
    events = [
        (f"{i:04}", url, rng.randrange(900), rng.random() < 0.04)
        for i, url in enumerate(urls)
    ]
    rows = resolved(
        spark,
        [
            (response if is_response else revisit)(*event)
            for *event, is_response in events
        ],
    )
    responses = [
        (url, minute, name) for name, url, minute, is_response in events if is_response
    ]
    assert {row.record_id: row.original_id for row in rows} == {
        name: max(
            (resp for resp in responses if resp[0] == url and resp[1] < minute),
            default=[None],
        )[-1]
        for name, url, minute, is_response in events
        if not is_response
    }


def test_no_records(spark):
    assert resolved(spark, []) == []


def test_read_warc_splits_by_content_length_and_reports_corrupt_files(spark, tmp_path):
    body = b"\xff\x00\r\n\r\nWARC/1.1\r\n\n\n" * 400_000
    records = [
        record("large", "response", "http://é/", 0, http(200, "X: é", body=body)),
        record(
            "bare line feeds",
            "response",
            "http://b/",
            0,
            b"HTTP/1.0 200 OK\nX: y\n\nbody\r\n\r\n",
        ),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records) + records[1][:-20])
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "c.warc").write_bytes(b"<html>")
    raw = read_warc(spark, str(tmp_path))
    assert sorted(
        row.path[-6:] for row in raw.filter("fault IS NOT NULL").collect()
    ) == ["a.warc", "c.warc"]
    payloads = sorted(
        parse_records(raw.filter("fault IS NULL")).toArrow()["payload"].to_pylist()
    )
    assert payloads == [b"body\r\n\r\n"] * 2 + [body] * 2
