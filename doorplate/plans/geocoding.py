"""Match free-text addresses to properties and geocode them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from doorplate.functions.text import postcode_key
from doorplate.operators.joins import lookup, hint_shuffle_join
from doorplate.operators.key_sets import KeySet
from doorplate.plans import exports, matching, places
from doorplate.session import run_concurrently
from doorplate.sources.storage import materialise


def link(requests: DataFrame, flatfile: DataFrame, threshold: float) -> DataFrame:
    """Return each request's ``postcode_key``, matched ``uprn`` (if any) and match ``method``.

    Exact word matching runs first (``exact``, or ``ambiguous`` if several properties match). Unmatched requests
    fall back to edit distance within their postcode (``fuzzy``) or, without a known postcode, to word overlap
    across all addresses (``search``). Requests that score below the threshold get ``none``.
    """
    exact_matches = matching.match_exactly(
        requests, hint_shuffle_join(matching.exact_index(flatfile, requests))
    )
    exact_results = materialise(
        requests.select("request_id", "address_text", "postcode").join(
            hint_shuffle_join(exact_matches), "request_id"
        )
    )
    unmatched = exact_results.filter("status = 'unmatched'").drop("uprn")
    fuzzy_matches, overlap_matches = run_concurrently(
        requests.sparkSession,
        lambda: matching.match_by_edit_distance(unmatched, flatfile, threshold),
        lambda: matching.match_by_word_overlap(unmatched, flatfile, threshold),
    )
    fallback_matches = (
        fuzzy_matches.filter(fuzzy_matches["similarity"] >= threshold)
        .selectExpr("request_id", "uprn AS nearest", "'fuzzy' AS found_by")
        .union(overlap_matches.selectExpr("request_id", "uprn", "'search'"))
    )
    return (
        exact_results.join(fallback_matches, "request_id", "left")
        .withColumn("postcode_key", postcode_key("postcode"))
        .selectExpr(
            "request_id",
            "postcode_key",
            "ifnull(uprn, nearest) AS uprn",
            "decode(status, 'matched', 'exact', 'ambiguous', status, ifnull(found_by, 'none')) AS method",
        )
    )


def geocode_links(links: DataFrame, flatfile: DataFrame, blpu: DataFrame) -> DataFrame:
    """Add each linked property's primary address and coordinates, falling back to the request's postcode centroid."""
    linked_keys = KeySet(links.select("uprn").dropna())
    points = places.get_property_points(linked_keys.likely(blpu))
    addresses = exports.select_primary_addresses(linked_keys.likely(flatfile)).join(
        hint_shuffle_join(points), "uprn", "left"
    )
    centroids = places.compute_postcode_centroids(blpu)
    geocoded = lookup(
        lookup(links, hint_shuffle_join(addresses), "uprn"),
        hint_shuffle_join(centroids),
        "postcode_key",
    )
    return geocoded.selectExpr(
        "request_id",
        "method",
        "uprn",
        "address_concat AS primary_address",
        "postcode",
        "ifnull(x, centre_x) AS x_coordinate",
        "ifnull(y, centre_y) AS y_coordinate",
        "nvl2(x, 'property', nvl2(centre_x, 'postcode', NULL)) AS located_by",
    )
