"""Country geometry: outline label points, map metrics and nearest country."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefgap.functions import columns as C
from reliefgap.session import ship_package

RING = "array<array<double>>"
# Candidate countries that are broadcast; more are matched in blocks of this size.
BLOCK_ROWS = 2048


def outer_ring_vertices(shape) -> "F.Column":
    """Vertices of the outer ring of a Polygon, or of each polygon of a
    MultiPolygon, closing vertex included; NULL for other shapes."""
    kind = F.get_json_object(shape, "$.type")
    coords = F.get_json_object(shape, "$.coordinates")
    poly = F.from_json(coords, f"array<{RING}>")
    multi = F.from_json(coords, f"array<array<{RING}>>")
    return (F.when(kind == "Polygon", F.get(poly, 0))
            .when(kind == "MultiPolygon", F.flatten(F.transform(multi, lambda p: F.get(p, 0)))))


def polygon_centroids(geo: DataFrame) -> DataFrame:
    """Plain mean of outer-ring vertices per outline (not area-weighted)."""
    v = geo.select("iso3", "name", outer_ring_vertices(F.col("shape_geojson")).alias("v"))
    v = v.filter(F.col("v").isNotNull() & (F.size("v") > 0))

    def mean_of(i):
        total = F.aggregate("v", F.lit(0.0), lambda acc, p: acc + F.get(p, i))
        return total / F.size("v")

    return v.select("iso3", "name", mean_of(1).alias("lat"), mean_of(0).alias("lng"))


def map_metrics(geo: DataFrame, metrics: DataFrame) -> DataFrame:
    """Every outline with its map metrics; defaults where a country has none."""
    m = metrics.withColumn("__hit", F.lit(True))
    j = geo.select("iso3", "name").join(m, "iso3", "left")
    sev = F.coalesce("severity", F.lit(1.0))
    ov = F.coalesce("oversight_score", F.lit(0.0))
    return j.select(
        "iso3", "name", F.coalesce("__hit", F.lit(False)).alias("has_crisis"),
        sev.alias("severity"), F.coalesce("funding_gap", F.lit(0.0)).alias("funding_gap"),
        ov.alias("oversight_score"), C.clip((sev - 1) / 4, 0.0, 1.0).alias("severity_scaled"),
        (ov / 5).alias("oversight_scaled"))


def _closest(lat: np.ndarray, lng: np.ndarray, countries: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Code and squared distance of each point's nearest country; the
    countries are in code order, so the smaller code wins ties."""
    d = ((lat[:, None] - countries["lat"].to_numpy(float)) ** 2 + (lng[:, None] - countries["lng"].to_numpy(float)) ** 2)
    best = np.argmin(d, axis=1)
    return countries["iso3"].to_numpy()[best], d[np.arange(len(lat)), best]


def nearest_country(points: DataFrame, candidates: DataFrame, key: list[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Nearest candidate by squared degree distance (ties: smaller iso3);
    NULL for a point without coordinates, or where there is no candidate.

    Up to ``block_rows`` candidates are broadcast and matched per Arrow
    batch of points; more are matched with the different coordinates block
    by block, and each coordinate keeps the best of its blocks.
    """
    ship_package(points.sparkSession)
    cand = candidates.select("iso3", "lat", "lng").dropna().distinct()
    hit = "lat double, lng double, nearest_iso3 string, distance_sq double"
    places = points.select(F.col("lat").cast("double"), F.col("lng").cast("double")).dropna().distinct()
    first = cand.orderBy("iso3").limit(block_rows + 1).collect()
    if len(first) <= block_rows:
        countries = points.sparkSession.sparkContext.broadcast(pd.DataFrame(first, columns=["iso3", "lat", "lng"]))

        def match(batches):
            for pdf in batches:
                there = pdf["lat"].notna() & pdf["lng"].notna() & (len(countries.value) > 0)
                pdf["nearest_iso3"], pdf["distance_sq"] = None, np.nan
                if there.any():
                    codes, distance = _closest(pdf["lat"][there].to_numpy(float), pdf["lng"][there].to_numpy(float), countries.value)
                    pdf.loc[there, "nearest_iso3"], pdf.loc[there, "distance_sq"] = codes, distance
                yield pdf.drop(columns=["lat", "lng"])

        kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in points.select(*key).schema)
        return points.select(*key, "lat", "lng").mapInPandas(match, f"{kept}, nearest_iso3 string, distance_sq double")

    def match_blocks(near: pd.DataFrame, countries: pd.DataFrame) -> pd.DataFrame:
        if near.empty or countries.empty:
            return pd.DataFrame({"lat": [], "lng": [], "nearest_iso3": [], "distance_sq": []})
        codes, distance = _closest(near["lat"].to_numpy(), near["lng"].to_numpy(), countries.sort_values("iso3"))
        return pd.DataFrame({"lat": near["lat"], "lng": near["lng"], "nearest_iso3": codes, "distance_sq": distance})

    blocks = {"place": -(-places.count() // block_rows) or 1, "country": -(-cand.count() // block_rows)}

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64(*df.columns), F.lit(blocks[own])))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks[other] - 1).cast("long")))))

    best = (dealt(places, "place", "country").groupBy("place", "country")
            .cogroup(dealt(cand, "country", "place").groupBy("place", "country")).applyInPandas(match_blocks, hit)
            .groupBy("lat", "lng").agg(F.min(F.struct("distance_sq", "nearest_iso3")).alias("best")))
    return points.select(*key, "lat", "lng").join(best, ["lat", "lng"], "left").select(*key, "best.nearest_iso3", "best.distance_sq")
