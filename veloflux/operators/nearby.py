"""The nearest station with a bike, found on a grid that widens.

Stations are points on the unit sphere, so neither the date line nor the poles are special. The space around
it is cut into cubes. An empty station is joined with the bikes of its own cube and the 26 around it; whatever
is nearer than one cube's width must be among them. Stations without such a neighbour are looked up again
among cubes four times as wide, so only remote ones meet stations far away, and no city is paired with itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veloflux.session import scratch_path

EARTH_METRES = 6_371_000.0
STATION = ["city", "station_id"]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def distance_metres(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance of two positions in degrees, by the haversine formula."""
    half_lat, half_lon = F.radians(other_lat - lat) / 2, F.radians(other_lon - lon) / 2
    chord = F.pow(F.sin(half_lat), F.lit(2)) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(F.sin(half_lon), F.lit(2))
    return 2 * EARTH_METRES * F.asin(F.least(F.sqrt(chord), F.lit(1.0)))


def located_status(readings: DataFrame) -> DataFrame:
    """Each station's last reading to arrive: city, station_id, bikes, lat, lon. Stations without a valid place are left out."""
    latest = readings.groupBy(*STATION).agg(F.max_by(F.struct("bikes", "lat", "lon"), F.struct("offset", "pos", "partition")).alias("s"))
    placed = F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180) & F.col("city").isNotNull() & F.col("station_id").isNotNull()
    return latest.select(*STATION, "s.*").where(placed)


def nearest_with_bikes(status: DataFrame, first_width: float = 1000.0) -> DataFrame:
    """For every station of ``status`` with 0 bikes: nearest_station_id, nearest_bikes and distance_m within its city.

    All three are NULL if the city has no station with a bike. ``first_width`` is the width of the first cubes in metres.
    """
    status = stored(status, "station-places")
    offers = status.where("bikes >= 1").select("city", F.col("station_id").alias("nearest_station_id"), F.col("bikes").alias("nearest_bikes"),
                                               F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"))
    empty = status.where("bikes = 0").drop("bikes")
    open_ = stored(empty.join(offers.select("city").distinct(), "city", "left_semi"), "empty-stations")
    found, width = None, first_width
    while not open_.isEmpty():
        cubes = _cubes_around(open_, width)
        targets = offers.select("*", *[c.alias(n) for n, c in _cube("to_lat", "to_lon", width).items()])
        distance = distance_metres(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon")).alias("distance_m")
        pairs = cubes.join(targets, ["city", "x", "y", "z"]).select(*STATION, F.struct(distance, "nearest_station_id", "nearest_bikes").alias("n"))
        nearest = pairs.groupBy(*STATION).agg(F.min("n").alias("n")).select(*STATION, "n.nearest_station_id", "n.nearest_bikes", "n.distance_m")
        if width < 2 * EARTH_METRES:
            # A chord is shorter than its arc, so everything within this distance was compared.
            nearest = nearest.where(F.col("distance_m") <= width * 0.999)
        nearest = stored(nearest, "nearest-stations")
        found = nearest if found is None else found.unionByName(nearest)
        open_ = stored(open_.join(nearest, STATION, "left_anti"), "empty-stations")
        width *= 4
    if found is None:
        return empty.select(*STATION, F.lit(None).cast("string").alias("nearest_station_id"), F.lit(None).cast("int").alias("nearest_bikes"),
                            F.lit(None).cast("double").alias("distance_m"))
    return empty.select(*STATION).join(found, STATION, "left")


def _cube(lat: str, lon: str, width: float) -> dict[str, Column]:
    """Numbers of the cube of ``width`` metres that holds a position."""
    lat_, lon_ = F.radians(lat), F.radians(lon)
    place = {"x": F.cos(lat_) * F.cos(lon_), "y": F.cos(lat_) * F.sin(lon_), "z": F.sin(lat_)}
    return {axis: F.floor(value * (EARTH_METRES / width)) for axis, value in place.items()}


def _cubes_around(places: DataFrame, width: float) -> DataFrame:
    """Each row once for its own cube (x, y, z) and once for each of the 26 around it."""
    cubes = places.select("*", *[cube.alias(axis) for axis, cube in _cube("lat", "lon", width).items()])
    for axis in "xyz":
        cubes = cubes.withColumn("step", F.explode(F.array(*map(F.lit, (-1, 0, 1))))).withColumn(axis, F.col(axis) + F.col("step"))
    return cubes.drop("step")


def backup_stations(readings: DataFrame, radius: float = 500.0) -> DataFrame:
    """For every station that runs empty, the one within ``radius`` metres that most often had a bike in the same message.

    Empty stations meet only the stations of their own message in neighbouring cubes. Of stations that help equally often the
    smallest id counts. Readings without bikes, ids or a valid place take no part; of a station's repeats in a message the last counts. Columns: city,
    station_id, empty_messages, backup_station_id (NULL if none ever helps), backup_messages.
    """
    message = ["partition", "offset"]
    placed = readings.where(
        "city is not null and station_id is not null and bikes is not null and lat between -90 and 90 and lon between -180 and 180"
    )
    last = F.max_by(F.struct("bikes", "lat", "lon"), "pos")
    status = stored(placed.groupBy(*message, *STATION).agg(last.alias("s")).select(*message, *STATION, "s.*"), "message-status")
    empty = status.where("bikes = 0").drop("bikes")
    # Slightly wider than the radius, so that rounding never puts a neighbour beyond the next cube.
    width = radius * 1.001 + 1
    offers = status.where("bikes >= 1").select(
        *message, F.col("station_id").alias("backup_station_id"), F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"),
        *[c.alias(n) for n, c in _cube("lat", "lon", width).items()],
    )
    near = distance_metres(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon")) <= radius
    helped = _cubes_around(empty, width).join(offers, [*message, "x", "y", "z"]).where(near)
    counts = helped.groupBy(*STATION, "backup_station_id").agg(F.count("*").alias("n"))
    best = counts.groupBy(*STATION).agg(F.min(F.struct((-F.col("n")).alias("less"), "backup_station_id")).alias("b"))
    stations = empty.groupBy(*STATION).agg(F.count("*").alias("empty_messages")).join(best, STATION, "left")
    return stations.select(*STATION, "empty_messages", "b.backup_station_id", F.coalesce(-F.col("b.less"), F.lit(0)).cast("long").alias("backup_messages"))
