"""Station lookups: phenomenon selection, map markers, click resolution, co-location.

Clicked points match stations inside a small box (both coordinate differences
at most the tolerance, inclusive).  Rather than testing every point against
every station, both sides get a grid cell one tolerance wide; a point's box
can only reach stations in its own or the eight neighbouring cells, so the
station side is copied to those nine cells and the match becomes an equi-join
followed by the exact box test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.functions.columns import label_second_piece
from airlens.functions.graph import connected_components
from airlens.functions.joins import broadcast_if_small

CLICK_TOLERANCE = "0.0001"

# Display labels of the phenomena and their stored names ("Amonia" is spelled
# as the catalog stores it).
PHENOMENON_LABELS = {
    "PM10": "Particulate Matter < 10 µm",
    "PM2.5": "Particulate Matter < 2.5 µm",
    "NO2": "Nitrogen dioxide",
    "O3": "Ozone",
    "SO2": "Sulphur dioxide",
    "NO": "Nitrogen monoxide",
    "BC": "Black Carbon",
    "NH3": "Amonia",
}

# Exact decimal type for clicked coordinates.
POINT_DECIMAL = "decimal(38,18)"


def stored_phenomenon(label: Column, labels: dict[str, str] | None = None) -> Column:
    """The stored phenomenon name of a display label (null when unknown)."""
    mapping = labels or PHENOMENON_LABELS
    pairs = [F.lit(x) for item in mapping.items() for x in item]
    return F.try_element_at(F.create_map(*pairs), label)


def select_phenomenon(status: DataFrame, label: str = "PM10", labels: dict[str, str] | None = None) -> DataFrame:
    """Status rows of one phenomenon, chosen by display label; unknown labels give none."""
    name = (labels or PHENOMENON_LABELS).get(label)
    if name is None:
        return status.where(F.lit(False))
    return status.where(F.col("parameter_name") == F.lit(name))


def station_markers(selected: DataFrame) -> DataFrame:
    """One map marker per status row: position, colour, short name and a label."""
    name = label_second_piece(F.col("location_name"))
    label = F.format_string("%s: %s %s (%s measurements)", name, F.col("parameter_name"),
                            F.col("parameter_value").cast("string"), F.col("num_measurements").cast("string"))
    return selected.select("series_id", "latitude", "longitude", "reference_color",
                           name.alias("station_name"), label.alias("label"))


def location_detail(status: DataFrame, location_name: str) -> DataFrame:
    """Every phenomenon of one station with mean, count and band colour."""
    return status.where(F.col("location_name") == F.lit(location_name)).select(
        "parameter_name", "parameter_value", "num_measurements", F.col("reference_color").alias("reference"))


def first_location_name(status: DataFrame) -> str | None:
    """Location name of the status row with the smallest series id (one scalar)."""
    row = status.where(F.col("series_id").isNotNull()).orderBy("series_id").select("location_name").first()
    return row["location_name"] if row else None


# --------------------------------------------------------------------------- clicked points

def click_points(probes: DataFrame) -> DataFrame:
    """Each probe's clicked point as exact decimals.

    The click is JSON: ``lat``/``lng`` when ``lat`` is present, otherwise
    ``latitude``/``longitude``; numbers or numeric text.  Anything else leaves
    the point null.
    """
    click = F.from_json("click", "map<string,string>")
    has_lat = F.coalesce(F.map_contains_key(click, F.lit("lat")), F.lit(False))

    def written(name: str) -> Column:
        # Numbers are read as decimals, since a map of texts shortens their digits; text is cast.
        number = F.from_json("click", f"{name} {POINT_DECIMAL}")[name]
        return F.coalesce(number, F.try_element_at(click, F.lit(name)).try_cast(POINT_DECIMAL))
    return probes.select(
        "*",
        F.when(has_lat, written("lat")).otherwise(written("latitude")).alias("point_latitude"),
        F.when(has_lat, written("lng")).otherwise(written("longitude")).alias("point_longitude"))


def _cell(coordinate: Column, tolerance: str) -> Column:
    # Null, and so no match, for coordinates too large for a cell number.
    return F.floor(coordinate / F.lit(tolerance).cast(POINT_DECIMAL)).try_cast("bigint")


def box_join(points: DataFrame, stations: DataFrame, tolerance: str = CLICK_TOLERANCE,
             keys: tuple[str, ...] = ()) -> DataFrame:
    """Pairs of point rows and station rows within the box.

    ``points`` carries ``point_latitude``/``point_longitude``; ``stations``
    carries ``latitude``/``longitude``; ``keys`` are further columns both
    sides must share.  The station side is copied into the nine cells around
    it; each point row meets only the stations of its own cell.  A station
    side of catalog size is broadcast, so the point side (which grows with
    use, and may crowd around one station) is never shuffled for the join.
    """
    tol = F.lit(tolerance).cast(POINT_DECIMAL)
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    station_cells = broadcast_if_small(
        stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .withColumn("_dlat", F.explode(offsets))
        .withColumn("_dlon", F.explode(offsets))
        .withColumn("_cell_lat", _cell(F.col("latitude"), tolerance) + F.col("_dlat"))
        .withColumn("_cell_lon", _cell(F.col("longitude"), tolerance) + F.col("_dlon"))
        .drop("_dlat", "_dlon"))
    point_cells = (points.where(F.col("point_latitude").isNotNull() & F.col("point_longitude").isNotNull())
                   .withColumn("_cell_lat", _cell(F.col("point_latitude"), tolerance))
                   .withColumn("_cell_lon", _cell(F.col("point_longitude"), tolerance)))
    joined = point_cells.join(station_cells, ["_cell_lat", "_cell_lon", *keys])
    inside = ((F.abs(F.col("point_latitude") - F.col("latitude")) <= tol)
              & (F.abs(F.col("point_longitude") - F.col("longitude")) <= tol))
    return joined.where(inside).drop("_cell_lat", "_cell_lon")


def match_points(points: DataFrame, stations: DataFrame, tolerance: str = CLICK_TOLERANCE) -> DataFrame:
    """Every (probe, station) pair whose box matches."""
    distinct_stations = stations.select("location_name", "latitude", "longitude").distinct()
    pairs = box_join(points.select("probe_id", "point_latitude", "point_longitude"), distinct_stations, tolerance)
    return pairs.select("probe_id", "location_name", "latitude", "longitude")


def resolve_locations(points: DataFrame, status: DataFrame, tolerance: str = CLICK_TOLERANCE,
                      labels: dict[str, str] | None = None) -> DataFrame:
    """Name of the first matching station showing the probe's phenomenon, per probe.

    Candidates are the status rows whose phenomenon is the probe's; the first
    by series id, then band colour, wins (not the nearest).  Probes without a
    point, label or match get null.
    """
    probes = points.select("probe_id", "point_latitude", "point_longitude",
                           stored_phenomenon(F.col("phenomenon_label"), labels).alias("parameter_name"))
    candidates = status.select("series_id", "reference_color", "location_name", "latitude", "longitude",
                               "parameter_name")
    pairs = box_join(probes.where(F.col("parameter_name").isNotNull()), candidates, tolerance,
                     keys=("parameter_name",))
    first = pairs.groupBy("probe_id").agg(
        F.min_by("location_name", F.struct("series_id", "reference_color")).alias("location_name"))
    return points.select("probe_id").join(first, "probe_id", "left")


def colocated_groups(stations: DataFrame, tolerance: str = CLICK_TOLERANCE) -> DataFrame:
    """Connected components of stations linked when within the box of each other.

    Stations order by (location, latitude, longitude), and a group is named by
    its smallest.  Stations at one point are represented by the smallest of
    them, so a crowded point gives one link per neighbouring point.
    """
    nodes = stations.select(
        "location", "latitude", "longitude", F.struct("location", "latitude", "longitude").alias("_id"))
    points = nodes.where("latitude is not null and longitude is not null").groupBy("latitude", "longitude").agg(
        F.min("_id").alias("_first"))
    clicked = points.select(F.col("_first").alias("a"), F.col("latitude").cast(POINT_DECIMAL).alias("point_latitude"),
                            F.col("longitude").cast(POINT_DECIMAL).alias("point_longitude"))
    near = box_join(clicked, points.withColumnRenamed("_first", "b"), tolerance)
    found = connected_components(near.select("a", "b"))
    labels = (nodes.join(points, ["latitude", "longitude"], "left")
              .join(found, F.col("_first") == F.col("node"), "left")
              .select("_id", F.coalesce("component", "_first", "_id").alias("_label")))
    sizes = labels.groupBy("_label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "_label").select(
        F.col("_id.location").alias("location"), F.col("_id.latitude").alias("latitude"),
        F.col("_id.longitude").alias("longitude"), F.col("_label.location").alias("group_id"), "group_size")
