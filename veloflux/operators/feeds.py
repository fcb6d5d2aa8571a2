"""Paged open-data feeds: validate pages and normalise each city's dialect.

Four cities serve paged responses ``{"total_count": N, "results": [...]}``,
each with its own field names. A dialect maps those names onto the canonical
station record. All four are read in one pass: one scan of the landed pages,
one JSON parse with the union of the dialects' fields, and a per-city choice of
field, rather than a scan and parse per city.

Reading rules shared by every dialect: counts are integers sent as JSON
integers or as text holding a decimal integer (else NULL); coordinates are JSON
numbers (else NULL); text is kept as sent, a JSON number giving its digits.
ISO times are read at their wall-clock value with the offset cut off, unless
``honor_offset`` is set, which reads the true instant.

Landed pages may be duplicated (same poll, city, feed and page offset); the
copies are identical, and all but one are dropped before parsing (see
``operators.copies``), or the records are made distinct when the pages do not
carry their input positions.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from veloflux.functions import epoch_to_ts, iso_local_to_ts, iso_to_ts, loose_int, parse_json, parse_listing
from veloflux.functions.json import explode_array, parse_once
from veloflux.operators.copies import drop_copies, has_positions

# Landed rows equal in these columns are copies of one page.
PAGE_KEY = ["poll_id", "city", "feed", "page_offset"]

RECORD_COLUMNS = [
    "poll_id",
    "city",
    "page_offset",
    "pos",
    "station_id",
    "name",
    "lat",
    "lon",
    "capacity",
    "num_bikes_available",
    "last_reported",
]


@dataclass(frozen=True)
class Dialect:
    """Upstream field names of one paged feed. Dotted names are nested fields.

    ``time_kind`` is ``"iso"`` (ISO text with offset) or ``"epoch"`` (epoch
    seconds). ``capacity_adds_bikes`` makes capacity the named field plus the
    bikes field, for feeds whose capacity field holds the free docks.
    """

    station_id: str
    name: str
    capacity: str
    lat: str
    lon: str
    bikes: str
    time: str
    time_kind: str = "iso"
    capacity_adds_bikes: bool = False


# Field names of the four paged feeds, as the upstream services publish them.
# Lille's capacity field holds the free docks, so its bikes may exceed it.
DIALECTS = {
    "paris": Dialect("stationcode", "name", "capacity", "coordonnees_geo.lat", "coordonnees_geo.lon",
                     "numbikesavailable", "duedate"),
    "lille": Dialect("libelle", "nom", "nbplacesdispo", "geo.lat", "geo.lon", "nbvelosdispo", "datemiseajour"),
    "strasbourg": Dialect("id", "na", "to", "la", "lg", "av", "last_reported", time_kind="epoch"),
    "toulouse": Dialect("number", "name", "bike_stands", "position.lat", "position.lon", "available_bikes",
                        "last_update"),
}

# Lille read with capacity = free docks + available bikes.
LILLE_DOCK_CAPACITY = replace(DIALECTS["lille"], capacity_adds_bikes=True)




def _element_schema(dialects: dict[str, Dialect]) -> StructType:
    """Union of the fields the dialects read: coordinates as doubles, the rest as text."""
    top: dict[str, object] = {}
    for d in dialects.values():
        for field in (d.station_id, d.name, d.capacity, d.bikes, d.time):
            top.setdefault(field, StringType())
        for field in (d.lat, d.lon):
            parent, _, child = field.partition(".")
            if child:
                nested = top.setdefault(parent, {})
                nested[child] = DoubleType()
            else:
                top[parent] = DoubleType()
    fields = []
    for name, dtype in top.items():
        if isinstance(dtype, dict):
            dtype = StructType([StructField(k, v, True) for k, v in dtype.items()])
        fields.append(StructField(name, dtype, True))
    return StructType(fields)


def _pick(dialects: dict[str, Dialect], column_of) -> Column:
    """CASE city WHEN <city> THEN <that dialect's column> ... END."""
    expr = None
    for city, d in dialects.items():
        value = column_of(d)
        expr = F.when(F.col("city") == city, value) if expr is None else expr.when(F.col("city") == city, value)
    return expr


def opendata_records(pages: DataFrame, dialects: dict[str, Dialect] | None = None,
                     honor_offset: bool = False) -> DataFrame:
    """Canonical station records from the paged feeds of the ``dialects`` cities.

    One row per element of ``results`` of every readable page, repeats kept;
    ``pos`` is the element's index in its page. Pages are routed by exact city
    name. Columns: ``RECORD_COLUMNS``.
    """
    dialects = dialects or DIALECTS
    chosen = pages.where((F.col("feed") == "opendata") & F.col("city").isin(list(dialects)))
    exact = has_positions(chosen)
    if exact:
        chosen = drop_copies(chosen, PAGE_KEY)
    results = parse_listing(F.col("body"), "results", _element_schema(dialects))["items"]
    generator, present = explode_array(results, ("pos", "r"))
    flat = chosen.select("poll_id", "city", "page_offset", generator).where(present)

    def field(name: str) -> Column:
        return F.col("r." + name)

    def capacity(d: Dialect) -> Column:
        if d.capacity_adds_bikes:
            return F.try_add(loose_int(field(d.capacity)), loose_int(field(d.bikes)))
        return loose_int(field(d.capacity))

    def reported(d: Dialect) -> Column:
        if d.time_kind == "epoch":
            return epoch_to_ts(field(d.time))
        return iso_to_ts(field(d.time)) if honor_offset else iso_local_to_ts(field(d.time))

    records = flat.select(
        "poll_id",
        "city",
        "page_offset",
        F.col("pos").cast("int").alias("pos"),
        _pick(dialects, lambda d: field(d.station_id)).alias("station_id"),
        _pick(dialects, lambda d: field(d.name)).alias("name"),
        _pick(dialects, lambda d: field(d.lat)).alias("lat"),
        _pick(dialects, lambda d: field(d.lon)).alias("lon"),
        _pick(dialects, capacity).alias("capacity"),
        _pick(dialects, lambda d: loose_int(field(d.bikes))).alias("num_bikes_available"),
        _pick(dialects, reported).alias("last_reported"),
    )
    return records if exact else records.distinct()


def normalize(pages: DataFrame, city: str, dialect: Dialect | None = None, honor_offset: bool = False) -> DataFrame:
    """Canonical records of one paged city, read with its dialect (or ``dialect``)."""
    return opendata_records(pages, {city: dialect or DIALECTS[city]}, honor_offset)


# Minimal shapes used to check a page: is the body an object, and is the
# expected array there? Elements are read as text so any element type passes.
_PAGE_SHAPE = StructType([
    StructField("results", ArrayType(StringType()), True),
    StructField("data", StructType([StructField("stations", ArrayType(StringType()), True)]), True),
])


def page_rejects(pages: DataFrame) -> DataFrame:
    """Pages that cannot be read, one row per page, with the reason.

    ``unreadable``: body NULL, not JSON or not an object. ``no_results``: an
    open-data page without a ``results`` array. ``no_data``: a GBFS page whose
    ``data.stations`` is not an array. An empty ``results`` array is the normal
    last page and is valid. Columns: poll_id, city, feed, page_offset, reason.
    """
    parsed = pages.select("poll_id", "city", "feed", "page_offset",
                          parse_once(parse_json(F.col("body"), _PAGE_SHAPE).alias("shape")))
    shape = F.col("shape")
    reason = (
        F.when(shape.isNull(), F.lit("unreadable"))
        .when((F.col("feed") == "opendata") & shape["results"].isNull(), F.lit("no_results"))
        .when(F.col("feed").startswith("gbfs_") & shape["data"]["stations"].isNull(), F.lit("no_data"))
    )
    flagged = parsed.select("poll_id", "city", "feed", "page_offset", reason.alias("reason"))
    return flagged.where(F.col("reason").isNotNull()).distinct()
