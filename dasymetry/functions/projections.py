"""Map projections as column expressions: projected coordinates back to longitude and latitude.

Formulas: Snyder, Map Projections - A Working Manual (USGS Professional Paper
1395). No datum shift is applied.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from dasymetry.functions import geometry as G


@dataclass(frozen=True)
class LambertConic:
    """Lambert conformal conic with two standard parallels. Angles in degrees, false origin and axis in metres.

    `unit` is the length of a coordinate unit in metres.
    """

    parallels: tuple[float, float]
    origin: tuple[float, float]  # latitude, longitude
    false_easting: float
    false_northing: float
    unit: float = 1.0
    axis: float = 6378137.0
    inverse_flattening: float = 298.257222101

    @property
    def eccentricity(self) -> float:
        f = 1 / self.inverse_flattening
        return math.sqrt(2 * f - f * f)

    def cone(self) -> tuple[float, float, float]:
        """Constant of the cone, its scale, and the distance from its tip to the origin."""
        e = self.eccentricity

        def reduced(lat: float) -> float:
            s = e * math.sin(lat)
            return math.tan(math.pi / 4 - lat / 2) / ((1 - s) / (1 + s)) ** (e / 2)

        first, second, middle = (math.radians(lat) for lat in (*self.parallels, self.origin[0]))
        m = [math.cos(lat) / math.sqrt(1 - (e * math.sin(lat)) ** 2) for lat in (first, second)]
        n = math.log(m[0] / m[1]) / math.log(reduced(first) / reduced(second)) if first != second else math.sin(first)
        scale = self.axis * m[0] / (n * reduced(first) ** n)
        return n, scale, scale * reduced(middle) ** n

    def lonlat(self, vertex: Column) -> Column:
        """[longitude, latitude] in degrees of a vertex [x, y]."""
        n, scale, tip = self.cone()
        x = vertex[0] * self.unit - self.false_easting
        y = F.lit(tip) - (vertex[1] * self.unit - self.false_northing)
        sign = math.copysign(1.0, n)
        # Latitude on the conformal sphere, then on the ellipsoid by a series that is exact to well under a millimetre.
        sphere = F.lit(math.pi / 2) - 2 * F.atan(F.pow(F.sqrt(x * x + y * y) / abs(scale), F.lit(1 / n)))
        e2 = self.eccentricity ** 2
        series = (e2 / 2 + 5 * e2 ** 2 / 24 + e2 ** 3 / 12 + 13 * e2 ** 4 / 360, 7 * e2 ** 2 / 48 + 29 * e2 ** 3 / 240 + 811 * e2 ** 4 / 11520,
                  7 * e2 ** 3 / 120 + 81 * e2 ** 4 / 1120, 4279 * e2 ** 4 / 161280)
        lat = sphere
        for k, weight in enumerate(series, 1):
            lat = lat + weight * F.sin(2 * k * sphere)
        return F.array(F.degrees(F.atan2(sign * x, sign * y) / n) + self.origin[1], F.degrees(lat))


#: Coordinate systems that layers may use. EPSG:2283 is the Virginia North state plane in US survey feet.
SYSTEMS = {
    "EPSG:4326": None,
    "EPSG:3857": G.mercator_to_lonlat,
    "EPSG:2283": LambertConic((38 + 2 / 60, 39.2), (37 + 40 / 60, -78.5), 3_500_000, 2_000_000, unit=1200 / 3937),
}


def to_lonlat(coords: Column, system: str) -> Column:
    """Coords in longitude and latitude; ValueError if the coordinate system is not supported."""
    if system not in SYSTEMS:
        raise ValueError(f"unsupported coordinate system {system}; use one of {', '.join(SYSTEMS)}")
    projection = SYSTEMS[system]
    if isinstance(projection, LambertConic):
        return F.transform(coords, lambda part: F.transform(part, lambda ring: F.transform(ring, projection.lonlat)))
    return projection(coords) if projection else coords
