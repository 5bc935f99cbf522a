"""Great-circle distance expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, radians, sin, sqrt

from tillhouse.functions.columns import ColumnOrName, column

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    lat_a: ColumnOrName, lng_a: ColumnOrName, lat_b: ColumnOrName, lng_b: ColumnOrName
) -> Column:
    """Return the haversine distance in km for coordinates in degrees, or null if any is null."""
    lat_term = sin(radians(column(lat_b) - column(lat_a)) / 2)
    lng_term = sin(radians(column(lng_b) - column(lng_a)) / 2)
    haversine = (
        lat_term * lat_term
        + cos(radians(lat_a)) * cos(radians(lat_b)) * lng_term * lng_term
    )
    return 2 * EARTH_RADIUS_KM * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))
