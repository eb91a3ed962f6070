"""Great-circle distance and map grid cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius in metres used for great-circle distances.
EARTH_RADIUS_M = 6_371_008.8


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in metres between two points given in degrees."""
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(a))


def grid_cell(deg: Column, cells_per_degree: int) -> Column:
    """Index of the grid cell of a coordinate: floor(deg * cells_per_degree)."""
    return F.floor(deg * F.lit(cells_per_degree)).cast("long")
