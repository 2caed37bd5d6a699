"""Resolve WARC revisit records to the content of their original responses.

When a server returns 304, the crawl contains only a revisit record with no body. The body is taken from the latest
earlier full response for the same resource, provided their validators match. That response's headers are updated
from the 304 following HTTP caching rules (RFC 9111, sections 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    left,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    trim,
    unix_micros,
    upper,
    when,
)

from starloom.llm.corpus import store, bind_once
from starloom.llm.spans import array_or_empty
from starloom.llm.warc import header
from starloom.operators.joins import skew_join
from starloom.operators.timeline import join_as_of

# Headers that apply only to a single connection.
_HOP_BY_HOP_HEADERS = (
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
)
# Headers that describe how to interpret the stored body, so a 304 must not overwrite them.
_CONTENT_HEADERS = (
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)
# Query parameters that track visitors and don't affect the content.
_TRACKING_PARAM = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"
_URL = r"(?is)^(https?)://(?:[^/?#]*@)?([^/?#]+)([^?#]*)\??([^#]*)"


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it is not an HTTP or HTTPS URL.

    Lowercases the scheme and host and uppercases percent-escapes. Removes credentials, default ports, the fragment
    and tracking parameters, and sorts the remaining query parameters.
    """
    scheme, host, path, query = (
        regexp_extract(trim(url), _URL, group) for group in range(1, 5)
    )
    origin = lower(concat(scheme, lit("://"), host))
    origin = regexp_replace(
        origin, r"^(http:.*?)\.?(?::80|:)?$|^(https:.*?)\.?(?::443|:)?$", "$1$2"
    )
    query_params = F.filter(
        split(_uppercase_escapes(query), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM),
    )
    base_url = concat(origin, regexp_replace(_uppercase_escapes(path), "^$", "/"))
    full_url = concat(base_url, lit("?"), array_join(sort_array(query_params), "&"))
    return when(scheme != "", regexp_replace(full_url, r"\?$", ""))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve each not-modified revisit in the parsed records (see ``warc.parse_records``).

    The original is the latest complete 200 response with the same canonical URL and a strictly earlier timestamp,
    with ties broken by the highest record id. ETags are compared (weak comparison) if both records have one;
    otherwise Last-Modified is compared. A revisit with neither header is accepted, because the server already
    checked the request's validators.

    Returns one row per revisit: ``record_id``, ``url``, ``canonical_url``, ``date``, the ``outcome`` (``resolved``,
    ``validator_mismatch``, ``no_original``, or ``malformed`` if it has no usable URL or date), the ``validator`` that
    was compared, ``original_id`` and ``original_date``, and, if resolved, the merged ``headers`` and the ``payload``.
    Records are deduplicated, other columns are ignored, and input without revisits returns no rows.
    """
    is_revisit = (col("type") == "revisit") & (
        col("profile").endswith("/server-not-modified") | (col("status") == 304)
    )
    is_full_response = (
        (col("type") == "response")
        & (col("status") == 200)
        & ~col("is_truncated").eqNullSafe(True)
    )
    captures = store(
        records.select(
            *(
                "record_id",
                "url",
                canonical_url(col("url")).alias("canonical_url"),
                "date",
                "payload",
            ),
            array_or_empty("headers").alias("headers"),
            when(is_revisit, True).when(is_full_response, False).alias("is_revisit"),
            monotonically_increasing_id().alias("capture"),
        ).filter(isnotnull("is_revisit"))
    )
    metadata_cols = ["record_id", "url", "canonical_url", "date"]
    revisits = (
        captures.filter("is_revisit")
        .groupBy(*metadata_cols, "headers")
        .agg(F.min("capture").alias("capture"))
    )
    responses = captures.filter("NOT is_revisit")
    matched = store(
        revisits.join(
            _join_originals_as_of(captures.filter("is_revisit"), responses),
            "capture",
            "left",
        )
    )
    originals = responses.selectExpr(
        "capture AS original",
        "record_id AS original_id",
        "date AS original_date",
        "headers AS stored",
        "payload",
    )
    outcome = (
        when(isnull("canonical_url") | isnull("date"), "malformed")
        .when(isnull("original"), "no_original")
        .when(col("check.agrees"), "resolved")
        .otherwise("validator_mismatch")
    )
    joined = skew_join(matched, originals, ["original"], "left")
    validated = joined.withColumn(
        "check", when(isnotnull("original"), _compare_validators())
    ).withColumn("outcome", outcome)
    is_resolved = col("outcome") == "resolved"
    return validated.select(
        *(*metadata_cols, "outcome", "check.validator", "original_id", "original_date"),
        when(is_resolved, merge_headers(col("stored"), col("headers"))).alias(
            "headers"
        ),
        when(is_resolved, col("payload")).alias("payload"),
    )


def merge_headers(stored: Column, updates: Column) -> Column:
    """Upsert ``updates`` into the stored headers by name, skipping hop-by-hop and protected content headers."""
    connection_options = F.filter(updates, lambda field: field["name"] == "connection")[
        "value"
    ]
    excluded_names = concat(
        lit([*_HOP_BY_HOP_HEADERS, *_CONTENT_HEADERS]),
        split(lower(array_join(connection_options, ",")), r"\s*,\s*"),
    )
    allowed_updates = bind_once(
        excluded_names,
        lambda names: F.filter(
            updates, lambda field: ~array_contains(names, field["name"])
        ),
    )
    return bind_once(
        allowed_updates,
        lambda new: concat(
            F.filter(stored, lambda old: ~array_contains(new["name"], old["name"])), new
        ),
    )


def _uppercase_escapes(text: Column) -> Column:
    def uppercase_hex_prefix(part: Column, i: Column) -> Column:
        return when(i == 0, part).otherwise(
            concat(upper(left(part, lit(2))), substr(part, lit(3)))
        )

    normalized = array_join(
        transform(split(text, "%(?=[0-9A-Fa-f]{2})"), uppercase_hex_prefix), "%"
    )
    return when(text.contains("%"), normalized).otherwise(text)


def _join_originals_as_of(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """Map each revisit's ``capture`` id to that of its ``original``, using an as-of join on key columns only."""
    timestamp = unix_micros("date")
    has_join_keys = "canonical_url IS NOT NULL AND date IS NOT NULL"
    revisit_keys = revisits.filter(has_join_keys).select(
        "canonical_url", (timestamp - 1).alias("moment"), "capture"
    )
    grouped_responses = responses.filter(has_join_keys).groupBy(
        "canonical_url", timestamp.alias("moment")
    )
    response_keys = grouped_responses.agg(
        max_by("capture", struct("record_id", "headers")).alias("original")
    )
    return join_as_of(
        revisit_keys, response_keys, ["canonical_url"], "moment", "capture"
    ).select("capture", "original")


def _compare_validators() -> Column:
    """Compare the new ``headers`` with the ``stored`` ones, returning the ``validator`` used and an ``agrees`` flag."""
    etags = [
        regexp_replace(header(col_name, "etag"), "^W/", "")
        for col_name in ("headers", "stored")
    ]
    last_modified = [
        header(col_name, "last-modified") for col_name in ("headers", "stored")
    ]

    def build_result(validator: str, is_match: Column) -> Column:
        return when(
            isnotnull(is_match),
            struct(lit(validator).alias("validator"), is_match.alias("agrees")),
        )

    has_no_validators = isnull(etags[0]) & isnull(last_modified[0])
    return coalesce(
        build_result("etag", etags[0] == etags[1]),
        build_result("last-modified", last_modified[0] == last_modified[1]),
        build_result("none", has_no_validators),
    )
