"""Sky geometry as column expressions: unit vectors, separations, frames."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Julian date of 1970-01-01 0h UT.
UNIX_EPOCH_JD = 2440587.5

# Obliquity of the ecliptic (J2000), degrees.
OBLIQUITY_DEG = 23.4392911

# Galactic frame: north galactic pole (RA, Dec) and galactic longitude of the
# north celestial pole, degrees.
GALACTIC_POLE_RA = 192.85948
GALACTIC_POLE_DEC = 27.12825
GALACTIC_NCP_LON = 122.93192


def date_to_jd(date: Column) -> Column:
    """Julian date at 0h UT of a DATE column."""
    return F.unix_date(date).cast("double") + F.lit(UNIX_EPOCH_JD)


def unit_vector(ra: Column, dec: Column) -> tuple[Column, Column, Column]:
    """Cartesian unit vector of an (RA, Dec) direction in degrees."""
    r, d = F.radians(ra), F.radians(dec)
    return F.cos(d) * F.cos(r), F.cos(d) * F.sin(r), F.sin(d)


def vector_to_radec(x: Column, y: Column, z: Column) -> tuple[Column, Column]:
    """RA in [0, 360) and Dec of a (not necessarily unit) vector."""
    ra = F.pmod(F.degrees(F.atan2(y, x)), F.lit(360.0))
    dec = F.degrees(F.atan2(z, F.sqrt(x * x + y * y)))
    return ra, dec


def separation_deg(ra1: Column, dec1: Column, ra2: Column, dec2: Column) -> Column:
    """Great-circle distance in degrees (haversine, stable at small angles)."""
    p1, p2 = F.radians(dec1), F.radians(dec2)
    dp = p2 - p1
    dl = F.radians(ra2 - ra1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.degrees(2 * F.asin(F.sqrt(a)))


def wrap180(delta_deg: Column) -> Column:
    """An angle difference wrapped to [-180, 180)."""
    return F.pmod(delta_deg + 180.0, F.lit(360.0)) - 180.0


def _rotation(frame: str) -> tuple[tuple[float, float, float], ...]:
    """Rows of the matrix taking equatorial unit vectors to the frame."""
    if frame == "ecliptic":
        e = math.radians(OBLIQUITY_DEG)
        return ((1.0, 0.0, 0.0), (0.0, math.cos(e), math.sin(e)), (0.0, -math.sin(e), math.cos(e)))
    if frame == "galactic":
        a, d = math.radians(GALACTIC_POLE_RA), math.radians(GALACTIC_POLE_DEC)
        lon = math.radians(GALACTIC_NCP_LON)
        pole = (math.cos(d) * math.cos(a), math.cos(d) * math.sin(a), math.sin(d))
        # x axis of the galactic frame: the direction of l = 0, b = 0, found
        # from the north celestial pole, which lies at l = GALACTIC_NCP_LON.
        ncp = (0.0, 0.0, 1.0)
        # component of the celestial pole perpendicular to the galactic pole
        dot = sum(p * n for p, n in zip(pole, ncp))
        perp = tuple(n - dot * p for n, p in zip(ncp, pole))
        norm = math.sqrt(sum(c * c for c in perp))
        perp = tuple(c / norm for c in perp)
        # perp points to l = lon; rotate it back by -lon about the pole
        cross = (
            pole[1] * perp[2] - pole[2] * perp[1],
            pole[2] * perp[0] - pole[0] * perp[2],
            pole[0] * perp[1] - pole[1] * perp[0],
        )
        x_axis = tuple(math.cos(lon) * p - math.sin(lon) * c for p, c in zip(perp, cross))
        y_axis = (
            pole[1] * x_axis[2] - pole[2] * x_axis[1],
            pole[2] * x_axis[0] - pole[0] * x_axis[2],
            pole[0] * x_axis[1] - pole[1] * x_axis[0],
        )
        return (x_axis, y_axis, pole)
    if frame == "equatorial":
        return ((1.0, 0.0, 0.0), (0.0, 1.0, 0.0), (0.0, 0.0, 1.0))
    raise ValueError(f"unknown frame {frame!r}")


FRAMES = ("equatorial", "ecliptic", "galactic")


def to_frame(ra: Column, dec: Column, frame: str) -> tuple[Column, Column]:
    """Longitude in [0, 360) and latitude of an equatorial direction in a frame."""
    if frame == "equatorial":
        lon = F.when(ra >= 360.0, ra - 360.0).when(ra < 0, ra + 360.0).otherwise(ra)
        return lon, dec
    x, y, z = unit_vector(ra, dec)
    m = _rotation(frame)
    fx = x * m[0][0] + y * m[0][1] + z * m[0][2]
    fy = x * m[1][0] + y * m[1][1] + z * m[1][2]
    fz = x * m[2][0] + y * m[2][1] + z * m[2][2]
    return vector_to_radec(fx, fy, fz)
