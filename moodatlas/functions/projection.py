"""Map projection for rendering boundaries. Spatial lookups use unprojected degrees and do not need it."""

import math

from moodatlas.functions.sql import double

# The conventional origin (lon, lat) and standard parallels for maps of the contiguous United States.
US_ORIGIN = (-96.0, 37.5)
US_PARALLELS = (29.5, 45.5)


def albers(
    lon: str,
    lat: str,
    origin: tuple[float, float] = US_ORIGIN,
    parallels: tuple[float, float] = US_PARALLELS,
) -> tuple[str, str]:
    """Return x and y expressions for the Albers equal-area projection of the unit sphere (Snyder, 1987)."""
    sin_lat1, sin_lat2 = (math.sin(math.radians(parallel)) for parallel in parallels)
    cone_constant = double((sin_lat1 + sin_lat2) / 2)

    def radius(phi: str) -> str:
        return f"sqrt({double(1 + sin_lat1 * sin_lat2)} - 2 * {cone_constant} * sin(radians({phi}))) / {cone_constant}"

    angle = (
        f"{cone_constant} * radians(pmod({lon} - {double(origin[0])} + 180, 360) - 180)"
    )
    return (
        f"{radius(lat)} * sin({angle})",
        f"{radius(double(origin[1]))} - {radius(lat)} * cos({angle})",
    )
