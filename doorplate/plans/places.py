"""Spatial queries: postcode centroids, nearest properties and distances to streets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorplate.functions.text import postcode_key
from doorplate.operators.columns import with_non_empty_text
from doorplate.operators.joins import lookup
from doorplate.operators.ranking import first_row_per_key
from doorplate.operators.spatial import finite_sql, least_distances, nearest_points

_COORDINATE_COLUMNS = ("x_coordinate AS x", "y_coordinate AS y")
# (0, 0) is a placeholder for missing coordinates.
_HAS_COORDINATES_SQL = f"{finite_sql('x', 'y')} AND (x != 0 OR y != 0)"


def get_property_points(blpu: DataFrame) -> DataFrame:
    """Return one point (``x``, ``y``) per property with coordinates: the westernmost, then southernmost."""
    return first_row_per_key(
        blpu.selectExpr("uprn", *_COORDINATE_COLUMNS).filter(_HAS_COORDINATES_SQL),
        ["uprn"],
        [],
        ["x", "y"],
    )


def compute_postcode_centroids(blpu: DataFrame) -> DataFrame:
    """Return the property count, point count and mean coordinates of each postcode."""
    keyed = with_non_empty_text(
        blpu.filter("uprn IS NOT NULL"),
        "postcode_key",
        postcode_key("postcode_locator"),
    )
    return (
        keyed.selectExpr("postcode_key", "uprn", *_COORDINATE_COLUMNS)
        .distinct()
        .groupBy("postcode_key")
        .agg(
            F.expr("count(DISTINCT uprn) AS properties"),
            F.expr(f"count_if({_HAS_COORDINATES_SQL}) AS points"),
            F.expr(f"avg(IF({_HAS_COORDINATES_SQL}, x, NULL)) AS centre_x"),
            F.expr(f"avg(IF({_HAS_COORDINATES_SQL}, y, NULL)) AS centre_y"),
        )
    )


def find_nearest_properties(
    requests: DataFrame, blpu: DataFrame, radius: float
) -> DataFrame:
    """Find the nearest property within ``radius`` metres, if any, for each request with coordinates."""
    request_points = requests.selectExpr("request_id", *_COORDINATE_COLUMNS).filter(
        finite_sql("x", "y")
    )
    property_points = blpu.filter("uprn IS NOT NULL").selectExpr(
        "uprn AS id", *_COORDINATE_COLUMNS
    )
    joined = lookup(
        request_points,
        nearest_points(request_points, property_points, radius),
        ["x", "y"],
    )
    return joined.selectExpr("request_id", "id AS uprn", "distance AS distance_m")


def compute_street_distances(
    lpi: DataFrame, blpu: DataFrame, streets: DataFrame
) -> DataFrame:
    """Compute the distance from each property to each street its addresses reference."""
    segments = streets.selectExpr(
        "usrn",
        "street_start_x AS x1",
        "street_start_y AS y1",
        "street_end_x AS x2",
        "street_end_y AS y2",
    )
    distances = least_distances(
        lpi.select("uprn", "usrn"),
        blpu.selectExpr("uprn", *_COORDINATE_COLUMNS),
        segments,
    )
    return distances.withColumnRenamed("distance", "distance_m")
