"""Resolve web archive revisit records that have no payload because the server returned "304 Not Modified"."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.operators.skew import skew_join
from broadsheet.sources.scratch import materialize

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"

# Headers of a 304 response that update a stored response (RFC 9110, 15.4.5). All others describe the stored payload
# or the connection, and are left unchanged.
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

_URL_PATTERN = r"(?s)^([^:/?#]+)://(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
_TRACKING_PARAMETER_PATTERN = r"^(utm_\w+|gclid|fbclid)="
_RECORD_KEY = ["path", "record_number"]


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it is not an absolute URL.

    Lowercases the scheme and host and sorts the query parameters. Removes credentials, default ports, dot segments,
    tracking parameters and the fragment.
    """
    scheme, host, path, query = (
        F.regexp_extract(F.btrim(url, F.lit(" <>")), _URL_PATTERN, group)
        for group in range(1, 5)
    )
    origin = F.regexp_replace(
        F.lower(F.concat(scheme, F.lit("://"), host)),
        "^(http:.*):80$|^(https:.*):443$",
        "$1$2",
    )

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, "/[^/]*$", "")
        child = F.concat(acc, F.lit("/"), segment)
        return (
            F.when(segment == "..", parent).when(segment == ".", acc).otherwise(child)
        )

    segments = F.split(
        F.substr(F.regexp_replace(path, r"/\.\.?$", "$0/"), F.lit(2)), "/"
    )
    parameters = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    base_url = F.concat(origin, F.aggregate(segments, F.lit(""), resolve_segment))
    sorted_query = F.array_join(F.sort_array(parameters), "&")
    return F.when(
        host != "", F.concat_ws("?", base_url, F.nullif(sorted_query, F.lit("")))
    )


def header_value(headers: Column, name: str) -> Column:
    """Return the value of the first header matching `name`, or null. `name` must be lowercase."""
    return F.get(F.filter(headers, lambda header: F.lower(header["name"]) == name), 0)[
        "value"
    ]


def merge_headers(
    stored_headers: Column,
    new_headers: Column,
    permitted: Sequence[str] = PERMITTED_HEADERS,
) -> Column:
    """Upsert the `permitted` headers from `new_headers` into `stored_headers`, matching by name."""
    updates = F.filter(
        new_headers,
        lambda header: F.lower(header["name"]).isin(
            [name.lower() for name in permitted]
        ),
    )
    updated_names = F.transform(updates, lambda header: F.lower(header["name"]))
    return F.concat(
        F.filter(
            stored_headers,
            lambda header: ~F.array_contains(updated_names, F.lower(header["name"])),
        ),
        updates,
    )


def resolve_revisits(
    records: DataFrame, permitted: Sequence[str] = PERMITTED_HEADERS
) -> DataFrame:
    """Join each not-modified revisit from `parse_warc_records` to its original response, one row per revisit.

    The original is the latest complete "200" response for the same canonical URL captured strictly earlier; ties go to
    the highest `path` and `record_number`. Returns the revisit's `path, record_number, record_id, canonical_url,
    captured_at`, the response's `original_id` and `original_captured_at`, and an `outcome`:

    - `resolved`: the ETags match or, if either is missing, the Last-Modified dates do. Only these rows include the
      response's `payload`, and its `headers` with the `permitted` ones updated.
    - `changed`: that validator differs, so the archive lacks the version that the server referred to.
    - `unverified`: the records have no validator type in common.
    - `no_original`: no such response exists, or the revisit has no usable URL or date.

    Records are deduplicated by `path` and `record_number`. Other record types, corrupt records and extra columns are
    ignored; input without revisits returns no rows. Payloads are shuffled once, and arbitrary URL skew is supported.
    """
    is_revisit = (F.col("record_type") == "revisit") & F.col("profile").contains(
        NOT_MODIFIED_PROFILE
    )
    is_full_response = (
        (F.col("record_type") == "response")
        & (F.col("status") == 200)
        & F.isnull("truncated")
    )
    captures = records.filter(is_revisit | is_full_response).select(
        F.struct(*_RECORD_KEY).alias("place"),
        "record_id",
        canonical_url(F.col("url")).alias("canonical_url"),
        "captured_at",
        (F.col("record_type") == "response").alias("is_full"),
        header_value(F.col("headers"), "etag").alias("etag"),
        header_value(F.col("headers"), "last-modified").alias("last_modified"),
        F.when(
            is_revisit,
            merge_headers(F.slice("headers", 1, 0), F.col("headers"), permitted),
        ).alias("updates"),
    )
    captures = materialize(captures, "captures")
    responses = records.filter(is_full_response).select(
        F.struct(*_RECORD_KEY).alias("source"), "headers", "payload"
    )
    if captures.groupBy("place").count().filter("count > 1").count():
        captures = captures.dropDuplicates(["place"])
        responses = responses.dropDuplicates(["source"])

    with_original = _with_latest_original(captures)
    source_key = F.when(F.col("outcome") == "resolved", F.col("original.place"))
    revisits = materialize(
        with_original.withColumn("outcome", _revisit_outcome()).withColumn(
            "source", source_key
        ),
        "revisits",
    )
    resolved = skew_join(revisits.filter(F.isnotnull("source")), responses, "source")
    return resolved.unionByName(
        revisits.filter(F.isnull("source")), allowMissingColumns=True
    ).select(
        "place.*",
        "record_id",
        "canonical_url",
        "captured_at",
        "outcome",
        F.col("original.record_id").alias("original_id"),
        F.col("original.captured_at").alias("original_captured_at"),
        merge_headers(F.col("headers"), F.col("updates"), permitted).alias("headers"),
        "payload",
    )


def _with_latest_original(captures: DataFrame) -> DataFrame:
    """As-of join each revisit in `captures` to the latest earlier full response for its URL, added as `original`.

    Captures are range-partitioned by URL and time, so a hot URL can span several evenly sized partitions. Each revisit
    looks back within its own partition, then falls back to the last response from the preceding partitions. The
    fallback table has only one row per partition.
    """
    sort_keys = ["canonical_url", "captured_at", "is_full", "place"]
    partitioned = materialize(
        captures.repartitionByRange(*sort_keys).withColumn(
            "slice", F.spark_partition_id()
        ),
        "slices",
    )
    response = F.when(
        F.col("is_full") & F.isnotnull("captured_at"),
        F.struct(
            "canonical_url",
            "captured_at",
            "place",
            "record_id",
            "etag",
            "last_modified",
        ),
    )
    preceding_window = Window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    last_per_partition = partitioned.groupBy("slice").agg(F.max(response).alias("last"))
    fallbacks = last_per_partition.select(
        "slice", F.max("last").over(preceding_window).alias("carried")
    )
    url_window = (
        Window.partitionBy("slice", "canonical_url")
        .orderBy(*sort_keys[1:])
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    revisits = partitioned.withColumn(
        "nearby", F.last(response, ignorenulls=True).over(url_window)
    ).filter("NOT is_full")
    latest = F.coalesce("nearby", "carried")
    original = F.when(latest["canonical_url"] == F.col("canonical_url"), latest)
    return revisits.join(F.broadcast(fallbacks), "slice").select(
        *captures.columns, original.alias("original")
    )


def _revisit_outcome() -> Column:
    """Classify a revisit by comparing its validators with those of the original response.

    A weak ETag matches a weak or strong stored ETag; a strong ETag requires an exact match (RFC 9111, 4.3.4).
    """
    etag = F.col("etag")
    stored_etag = F.col("original.etag")
    validators_match = F.coalesce(
        (etag == stored_etag) | (etag == F.concat(F.lit("W/"), stored_etag)),
        F.col("last_modified") == F.col("original.last_modified"),
    )
    outcome = (
        F.when(validators_match, "resolved")
        .when(~validators_match, "changed")
        .otherwise("unverified")
    )
    return F.when(F.isnull("original"), "no_original").otherwise(outcome)
