"""Great-circle distance calculations."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, radians, sin, sqrt

from legwork.functions import ColumnOrName

EARTH_RADIUS_MILES = 3958.8


def great_circle_miles(
    from_latitude: ColumnOrName,
    from_longitude: ColumnOrName,
    to_latitude: ColumnOrName,
    to_longitude: ColumnOrName,
) -> Column:
    """Return the haversine distance in miles between two coordinates given in degrees."""
    lat1 = radians(from_latitude)
    lat2 = radians(to_latitude)
    dlon = radians(to_longitude) - radians(from_longitude)
    haversine = sin((lat2 - lat1) / 2) ** 2 + cos(lat1) * cos(lat2) * sin(dlon / 2) ** 2
    # Floating-point error can push the haversine slightly above 1 for antipodal points.
    return 2 * EARTH_RADIUS_MILES * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))
