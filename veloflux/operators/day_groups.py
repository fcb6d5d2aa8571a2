"""Groups of stations whose bikes rise and fall at the same hours of the day.

A station's profile is its mean bikes at each hour of the day, relative to its best hour. Profiles are grouped by k-means. All sums
are taken over whole numbers and every choice depends on the profiles alone, so the groups are the same on every run and in any row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veloflux.operators.nearby import stored
from veloflux.operators.occupancy import STATION

HOURS = 24
# Profiles are kept as whole numbers of this size for a station's best hour.
UNIT = 1_000_000_000


def day_profiles(hourly: DataFrame) -> DataFrame:
    """city, station_id and ``profile``: the 24 hourly means in units, the greatest being ``UNIT``.

    Hours without a mean take the mean of the others. A station that never has a bike has a profile of zeros.
    """
    known = hourly.where("bikes is not null")
    means = F.array(*[F.avg(F.when(F.hour("updated_at") == h, F.col("bikes"))) for h in range(HOURS)])
    stations = known.groupBy(*STATION).agg(means.alias("means"))
    have = F.filter("means", lambda m: m.isNotNull())
    usual = F.aggregate(have, F.lit(0.0), lambda total, m: total + m) / F.size(have)
    stations = stations.withColumn("usual", usual).withColumn("top", F.array_max("means"))
    share = F.transform("means", lambda m: F.when(F.col("top") > 0, F.coalesce(m, F.col("usual")) / F.col("top")).otherwise(F.lit(0.0)))
    return stations.select(*STATION, F.transform(share, lambda s: F.round(s * UNIT).cast("long")).alias("profile"))


def _nearest(centres: list[tuple]) -> Column:
    """(distance, number) of the centre nearest to ``profile``; distances are in shares of the best hour."""
    rows = ", ".join(f"array({', '.join(f'{float(value)!r}D' for value in centre)})" for centre in centres)
    return F.expr(f"""array_min(transform(array({rows}), (centre, number) -> named_struct(
        'distance', sqrt(aggregate(zip_with(profile, centre, (p, c) -> pow((p - c) / {UNIT}, 2)), 0D, (total, square) -> total + square)),
        'number', number)))""")


def first_centres(shapes: DataFrame, k: int) -> list[tuple]:
    """Up to ``k`` different profiles, each drawn with a chance that grows with its squared distance to those before.

    The draw is a race: every profile gets an exponential waiting time from its own hash, and the shortest wins.
    """
    centres: list[tuple] = []
    while len(centres) < k:
        chance = F.col("stations") * (F.pow(_nearest(centres)["distance"], F.lit(2)) if centres else F.lit(1.0))
        drawn = (F.pmod(F.xxhash64(F.lit(len(centres)), "profile"), F.lit(1 << 40)) + 1) / F.lit(float((1 << 40) + 1))
        race = shapes.select("profile", chance.alias("chance"), drawn.alias("drawn")).where("chance > 0")
        winner = race.agg(F.min(F.struct(-F.log("drawn") / F.col("chance"), "profile"))).first()[0]
        if winner is None:
            break
        centres.append(tuple(winner["profile"]))
    return centres


def group_stations(hourly: DataFrame, k: int = 5) -> DataFrame:
    """city, station_id, group (from 1) and the distance to the group's mean profile.

    Fewer than ``k`` different profiles give as many groups. Only the ``k`` centres ever reach the driver.
    """
    profiles = stored(day_profiles(hourly), "day-profiles")
    shapes = stored(profiles.groupBy("profile").agg(F.count("*").alias("stations")), "day-shapes")
    centres = first_centres(shapes, k)
    if not centres:
        return profiles.select(*STATION, F.lit(None).cast("int").alias("group"), F.lit(None).cast("double").alias("distance"))
    seen = set()
    # Every step lowers the total distance; near ties could alternate, so a repeated state ends the search as well.
    while tuple(centres) not in seen:
        seen.add(tuple(centres))
        near = shapes.withColumn("near", _nearest(centres))
        sums = [F.sum(F.col("profile")[h] * F.col("stations")).alias(f"h{h}") for h in range(HOURS)]
        farthest = F.max(F.struct("near.distance", "profile")).alias("farthest")
        found = near.groupBy("near.number").agg(F.sum("stations").alias("n"), farthest, *sums).collect()
        means = {row["number"]: tuple(row[f"h{h}"] / row["n"] for h in range(HOURS)) for row in found}
        # A group that lost all its stations starts again at the profile farthest from its own centre.
        spare = sorted((row["farthest"] for row in found), key=lambda f: (f["distance"], f["profile"]))
        centres = [means[i] if i in means else tuple(spare.pop()["profile"]) for i in range(len(centres))]
    placed = profiles.withColumn("near", _nearest(sorted(centres)))
    return placed.select(*STATION, (F.col("near.number") + 1).alias("group"), F.col("near.distance").alias("distance"))
