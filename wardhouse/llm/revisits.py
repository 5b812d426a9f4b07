"""Resolve "not modified" captures in a web archive to their original content.

For a conditional request, a crawler stores only the server's 304 response. The content comes from
the latest earlier full response for the same URL, provided the validators match (RFC 9111, 4.3.4).
Headers that a 304 may update are taken from the newer response (RFC 9110, 15.4.5).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.llm.spans import let
from wardhouse.llm.urls import canonical_url
from wardhouse.operators.joins import lookup
from wardhouse.scratch import materialize

# Headers that a 304 response may update. None of them affects how the stored payload is decoded.
PERMITTED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)
_FULL_RESPONSE_STATUSES = (200, 203)


def resolve_revisits(
    records: DataFrame, permitted_headers: Sequence[str] = PERMITTED_HEADERS
) -> DataFrame:
    """Return one row per not-modified capture in ``records``, the output of ``parse_records``.

    A not-modified capture is a revisit with the server-not-modified profile or a 304 response.
    Each row has its ``record_id``, ``target_uri``, canonical ``url`` and ``captured_at``; the
    ``original_id`` and ``original_at`` of the latest strictly earlier complete 200 or 203 response
    for that URL; and an ``outcome``:

    * ``resolved``: the ETags match or, if either is missing, Last-Modified matches; or there is
      nothing to compare and the capture has no validator. The row then includes the original's
      ``status``, ``payload`` and ``headers``, with the permitted headers updated.
    * ``validator_mismatch``: the compared validators or the payload digests differ.
    * ``unverified``: the original lacks the validators present in the capture.
    * ``no_original``: no such response exists, or the capture has no valid URL or timestamp.

    Timestamp ties between responses are broken by highest id. Duplicate responses count once, while
    duplicate captures produce duplicate rows. Other columns are ignored, and empty input produces
    empty output.
    """
    warc_type = F.col("warc_type")
    status = F.col("status")
    is_full = (
        (warc_type == "response")
        & status.isin(*_FULL_RESPONSE_STATUSES)
        & F.col("is_whole")
    )
    is_revisit = (warc_type == "revisit") & F.col("profile").endswith(
        "/server-not-modified"
    )
    content_cols = [
        "record_id",
        "captured_at",
        "payload_digest",
        "status",
        "headers",
        "payload",
    ]
    annotated = records.filter(
        is_full | is_revisit | (warc_type == "response") & (status == 304)
    ).select(
        F.monotonically_increasing_id().alias("row"),
        is_full.eqNullSafe(True).alias("is_full"),
        canonical_url(F.col("target_uri")).alias("url"),
        "target_uri",
        *content_cols,
    )
    # Materialize so that row ids are stable and the as-of join can skip reading the payloads.
    captures = materialize(annotated, "captures", compression="zstd")
    originals = captures.filter("is_full").select(
        F.col("row").alias("original_row"), F.struct(*content_cols).alias("original")
    )
    joined = lookup(_with_original_row(captures), originals, ["original_row"])

    def if_resolved(column: Column, name: str) -> Column:
        return F.when(F.col("outcome") == "resolved", column).alias(name)

    return (
        joined.withColumns(
            {
                "new": _cache_validators(F.col("headers")),
                "old": _cache_validators(F.col("original.headers")),
                "renewed": _updated_headers(F.col("headers"), permitted_headers),
            }
        )
        .withColumns(
            {
                "outcome": _revalidation_outcome(),
                "renewed_names": F.transform("renewed.name", F.lower),
            }
        )
        .select(
            *("record_id", "target_uri", "url", "captured_at", "outcome"),
            F.col("original.record_id").alias("original_id"),
            F.col("original.captured_at").alias("original_at"),
            if_resolved(F.col("original.status"), "status"),
            if_resolved(F.concat(_retained_headers(), "renewed"), "headers"),
            if_resolved(F.col("original.payload"), "payload"),
        )
    )


def _with_original_row(captures: DataFrame) -> DataFrame:
    """As-of join each not-modified capture to the preceding full response, adding ``original_row``.

    Captures are range-partitioned by URL and time so that a skewed URL is spread across tasks.
    Each partition needs only one row from all earlier partitions: their last full response.
    """
    sort_cols = ["url", "captured_at", "is_full"]
    has_join_keys = F.col("url").isNotNull() & F.col("captured_at").isNotNull()
    tiebreak = F.xxhash64("payload_digest", "headers").alias("tiebreak")
    response = F.struct("url", "captured_at", "record_id", tiebreak, "row")
    capture = F.struct("record_id", "target_uri", "payload_digest", "headers")
    partitioned = materialize(
        captures.select(
            *sort_cols,
            "row",
            F.when(F.col("is_full") & has_join_keys, response).alias("response"),
            F.when(~F.col("is_full"), capture).alias("capture"),
        )
        .repartitionByRange(*sort_cols, "row")
        .withColumn("range", F.spark_partition_id()),
        "ranged-captures",
    )
    # One row per shuffle partition is small enough for an unpartitioned window and a broadcast.
    preceding_partitions = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover = (
        partitioned.groupBy("range")
        .agg(F.max("response").alias("last"))
        .select("range", F.max("last").over(preceding_partitions).alias("carried"))
    )
    url_window = Window.partitionBy("range", "url").orderBy(*sort_cols[1:])
    local_latest = F.max("response").over(
        url_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(F.broadcast(carryover), "range")
        .withColumn("latest", F.greatest(local_latest, "carried"))
        .filter(~F.col("is_full"))
        .select(
            *("url", "captured_at", "capture.*"),
            F.when(F.col("latest.url") == F.col("url"), F.col("latest.row")).alias(
                "original_row"
            ),
        )
    )


def _header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: F.lower(header["name"]) == name)["value"]


def _cache_validators(headers: Column) -> Column:
    return F.struct(
        F.get(_header_values(headers, "etag"), 0).alias("etag"),
        F.get(_header_values(headers, "last-modified"), 0).alias("modified"),
    )


def _revalidation_outcome() -> Column:
    """Compute ``outcome``. Strong ETags must match exactly; weak ETags ignore the ``W/`` prefix."""
    new, old = F.col("new"), F.col("old")
    etags_match = (new.etag == old.etag) | (new.etag == F.concat(F.lit("W/"), old.etag))
    digests = [F.lower(name) for name in ("payload_digest", "original.payload_digest")]
    algorithms = [F.substring_index(digest, ":", 1) for digest in digests]
    digests_match = F.when(algorithms[0] == algorithms[1], digests[0] == digests[1])
    validators_match = F.coalesce(
        etags_match, new.modified == old.modified, digests_match
    )
    return (
        F.when(F.col("original_row").isNull(), "no_original")
        .when(~validators_match | ~digests_match, "validator_mismatch")
        .when(
            validators_match | F.coalesce(new.etag, new.modified).isNull(), "resolved"
        )
        .otherwise("unverified")
    )


def _updated_headers(headers: Column, permitted: Sequence[str]) -> Column:
    """Return the permitted headers, excluding hop-by-hop headers listed in ``Connection``."""
    hop_by_hop = F.split(
        F.lower(F.array_join(_header_values(headers, "connection"), ",")), " *, *"
    )
    names = F.array_except(F.lit([name.lower() for name in permitted]), hop_by_hop)

    def filter_headers(allowed: Column) -> Column:
        return F.filter(
            headers, lambda header: F.array_contains(allowed, F.lower(header["name"]))
        )

    return F.coalesce(let(names, filter_headers), F.array())


def _retained_headers() -> Column:
    retained = F.filter(
        "original.headers",
        lambda header: ~F.array_contains("renewed_names", F.lower(header["name"])),
    )
    return F.coalesce(retained, F.array())
