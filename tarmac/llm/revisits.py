"""Resolve a crawl's not-modified revisit records to their original responses.

When a server returns 304, the crawler stores no payload. An as-of join on canonical URL finds the latest
preceding full response. If the validators match, its payload is reused and its headers are updated
from the 304 following HTTP caching rules (RFC 9111, sections 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.prefix_scan import exclusive_prefix_aggregates
from tarmac.llm.relations import materialise
from tarmac.llm.text import bind_once

# Headers that a 304 must not update: hop-by-hop headers and those that describe the stored payload.
PROTECTED_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
)

_EMPTY_OR_TRACKING_PARAMETER = r"(?i)^(\z|(utm_[^=]*|fbclid|gclid)(=|\z))"
_MICROSECONDS_PER_HOUR = 3_600_000_000


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it is blank.

    Strips the http(s) scheme, user info, ``www.``, default port, fragment and tracking parameters, lowercases
    the host and sorts the remaining parameters. An empty path becomes ``/``; other paths are unchanged.
    """

    def normalise(stripped_url: Column) -> Column:
        authority = F.lower(F.regexp_extract(stripped_url, r"^([^/?]*@)?([^/?]*)", 2))
        host = F.regexp_replace(authority, r"^www\.|\.?(:80|:443)?\z", "")
        path = F.regexp_extract(stripped_url, r"^[^/?]*/?([^?]*)", 1)
        params = F.split(F.regexp_extract(stripped_url, r"(?s)\?(.*)", 1), "&")
        retained_params = F.sort_array(
            F.filter(params, lambda param: ~param.rlike(_EMPTY_OR_TRACKING_PARAMETER))
        )
        query = bind_once(
            F.array_join(retained_params, "&"),
            lambda joined: F.when(joined != "", joined),
        )
        return F.when(
            stripped_url != "",
            F.concat_ws("?", F.concat(host, F.lit("/"), path), query),
        )

    return bind_once(
        F.regexp_replace(F.substring_index(F.trim(url), "#", 1), r"^(?i)https?://", ""),
        normalise,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in the output of ``warc.parse_records``, including 304 responses.

    Each row has the revisit's record_id, url, canonical_url and captured_at, the original_id and
    original_captured_at of the latest strictly earlier, untruncated 200 response, and a ``resolution``:

    - ``resolved``: the ETags match or, if either ETag is missing, the Last-Modified dates match.
    - ``unverified``: the two records have no validator in common to compare.
    - ``validator_mismatch``: the revisit refers to a different version of the page.
    - ``no_original``: there is no such response, or the revisit has no URL or timestamp.

    In the first two cases, status and payload come from the original and the headers are merged; otherwise
    all three are null. Timestamp ties between responses go to the greatest record_id. Duplicate responses
    count once, while duplicate revisits each produce a row. Payloads pass through unchanged, even if empty
    or very large. Other columns are ignored, and empty input returns no rows.

    The records are parsed once and materialised, and payloads are only involved in the final join. URLs with
    very many captures are scanned in hourly buckets, and adaptive query execution splits their skewed joins.
    """
    captures = materialise(_extract_captures(records), "warc-captures")
    original = F.struct(
        "row_id", "record_id", "captured_at", "status", "headers", "payload"
    )
    originals = captures.filter("NOT is_revisit").select(original.alias("original"))
    revisits = captures.filter("is_revisit").drop("status", "payload")
    with_original_row = revisits.join(
        materialise(_find_latest_responses(captures), "warc-as-of"),
        ["canonical_url", "instant"],
        "left",
    )
    joined = with_original_row.join(
        originals, F.col("original_row") == F.col("original.row_id"), "left"
    )
    is_usable = F.col("resolution").isin("resolved", "unverified")
    stored_headers = F.col("original.headers")
    new_headers = F.col("headers")
    return joined.withColumn(
        "resolution", _resolution_status(stored_headers, new_headers)
    ).select(
        "record_id",
        "url",
        "canonical_url",
        "captured_at",
        F.col("original.record_id").alias("original_id"),
        F.col("original.captured_at").alias("original_captured_at"),
        "resolution",
        F.when(is_usable, F.col("original.status")).alias("status"),
        F.when(is_usable, _merge_headers(stored_headers, new_headers)).alias("headers"),
        F.when(is_usable, F.col("original.payload")).alias("payload"),
    )


def _extract_captures(records: DataFrame) -> DataFrame:
    """Select the revisits and full responses. Row ids are only stable once the result is materialised."""
    record_type = F.col("record_type")
    status = F.col("status")
    has_not_modified_profile = (record_type == "revisit") & F.col("profile").contains(
        "server-not-modified"
    )
    is_revisit = F.when(
        has_not_modified_profile
        | (record_type.isin("response", "revisit") & (status == 304)),
        True,
    ).when(
        (record_type == "response")
        & (status == 200)
        & ~F.col("truncated").eqNullSafe(True),
        False,
    )
    return records.select(
        F.monotonically_increasing_id().alias("row_id"),
        is_revisit.alias("is_revisit"),
        canonical_url(F.col("url")).alias("canonical_url"),
        F.unix_micros("captured_at").alias("instant"),
        F.coalesce("headers", F.array()).alias("headers"),
        *("record_id", "url", "captured_at", "status", "payload"),
    ).filter("is_revisit IS NOT NULL")


def _find_latest_responses(captures: DataFrame) -> DataFrame:
    """Return the row id (``original_row``) of the latest earlier response for each URL and timestamp that has one."""
    response = F.when(~F.col("is_revisit"), F.struct("instant", "record_id", "row_id"))
    timeline = (
        captures.dropna(subset=["canonical_url", "instant"])
        .groupBy("canonical_url", "instant")
        .agg(F.max(response).alias("latest"))
    )
    return (
        exclusive_prefix_aggregates(
            timeline,
            "canonical_url",
            "instant",
            {"latest": F.max},
            _MICROSECONDS_PER_HOUR,
        )
        .filter("latest IS NOT NULL")
        .select(
            "canonical_url", "instant", F.col("latest.row_id").alias("original_row")
        )
    )


def _header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: F.lower(header["name"]) == name)["value"]


def _resolution_status(stored_headers: Column, new_headers: Column) -> Column:
    (stored_etag, new_etag), (stored_date, new_date) = (
        [
            F.get(_header_values(headers, name), 0)
            for headers in (stored_headers, new_headers)
        ]
        for name in ("etag", "last-modified")
    )
    # A new weak ETag also matches a stored strong ETag with the same value, but not vice versa.
    validators_match = F.coalesce(
        new_etag.isin(stored_etag, F.concat(F.lit("W/"), stored_etag)),
        new_date == stored_date,
    )
    resolution = bind_once(
        validators_match,
        lambda is_match: F.when(is_match, "resolved").when(
            ~is_match, "validator_mismatch"
        ),
    )
    return F.when(stored_headers.isNull(), "no_original").otherwise(
        F.coalesce(resolution, F.lit("unverified"))
    )


def _merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Merge in the new headers, each replacing all stored headers of the same name.

    New headers listed in ``PROTECTED_HEADERS`` or in the new Connection header are ignored.
    """

    def drop_headers(headers: Column, names: Column) -> Column:
        return bind_once(
            names,
            lambda excluded: F.filter(
                headers, lambda h: ~F.array_contains(excluded, F.lower(h["name"]))
            ),
        )

    def apply_updates(updates: Column) -> Column:
        return F.concat(
            drop_headers(
                stored_headers, F.transform(updates["name"], lambda name: F.lower(name))
            ),
            updates,
        )

    hop_by_hop_names = F.split(
        F.lower(F.array_join(_header_values(new_headers, "connection"), ",")),
        r"\s*,\s*",
    )
    return bind_once(
        drop_headers(
            new_headers, F.concat(F.lit(list(PROTECTED_HEADERS)), hop_by_hop_names)
        ),
        apply_updates,
    )
