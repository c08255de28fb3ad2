"""The Lambert conformal conic projection (Snyder, Map Projections: A Working Manual, ch. 15)."""

import math
from dataclasses import dataclass
from types import ModuleType

from pyspark.sql import Column
from pyspark.sql import functions as F

# The GRS 80 ellipsoid.
_SEMI_MAJOR_AXIS = 6378137.0
_FLATTENING = 1 / 298.257222101
_ECCENTRICITY = math.sqrt(_FLATTENING * (2 - _FLATTENING))


def _parallel_radius(lat: float) -> float:
    """Return the radius of a parallel, in units of the semi-major axis."""
    angle = math.radians(lat)
    return math.cos(angle) / math.sqrt(1 - (_ECCENTRICITY * math.sin(angle)) ** 2)


def _tan_half_colatitude(
    lat: Column | float, backend: ModuleType = math
) -> Column | float:
    """Return the tangent of half the conformal colatitude. For a column, use ``F`` as backend."""
    angle = backend.radians(lat)
    e_sin = _ECCENTRICITY * backend.sin(angle)
    return backend.tan(math.pi / 4 - angle / 2) / ((1 - e_sin) / (1 + e_sin)) ** (
        _ECCENTRICITY / 2
    )


@dataclass(frozen=True)
class LambertConic:
    """A northern-hemisphere conic projection with two standard parallels. Angles are in degrees."""

    crs: str
    parallels: tuple[float, float]
    origin_lon: float
    origin_lat: float
    false_easting: float
    false_northing: float

    def project(self, lon: Column, lat: Column) -> tuple[Column, Column]:
        """Return the easting and northing in metres. Both are null at the south pole."""
        radii = [_parallel_radius(parallel) for parallel in self.parallels]
        tangents = [_tan_half_colatitude(parallel) for parallel in self.parallels]
        cone = math.log(radii[0] / radii[1]) / math.log(tangents[0] / tangents[1])
        scale = _SEMI_MAJOR_AXIS * radii[0] / (cone * tangents[0] ** cone)
        apex_northing = (
            self.false_northing + scale * _tan_half_colatitude(self.origin_lat) ** cone
        )

        radius = F.when(lat > -90, scale * _tan_half_colatitude(lat, F) ** cone)
        angle = cone * F.radians(lon - self.origin_lon)
        return self.false_easting + radius * F.sin(
            angle
        ), apex_northing - radius * F.cos(angle)


# The published parameters of the Massachusetts Mainland state plane.
STATE_PLANE = LambertConic(
    crs="EPSG:26986",
    parallels=(41 + 43 / 60, 42 + 41 / 60),
    origin_lon=-71.5,
    origin_lat=41.0,
    false_easting=200000.0,
    false_northing=750000.0,
)
