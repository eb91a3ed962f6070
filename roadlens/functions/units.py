"""Unit conversions of bus signals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# dashboard_speed value sent when the speed signal is missing.
MISSING_SPEED = 65535


def kmh(speed_hundredths: Column | str = "dashboard_speed") -> Column:
    """Dashboard speed in km/h: the integer hundredths divided by 100.

    A true division (not a product with 0.01), so the result is the correctly
    rounded quotient, e.g. 35 gives 0.35 exactly as a double literal would.
    """
    c = F.col(speed_hundredths) if isinstance(speed_hundredths, str) else speed_hundredths
    return (c.cast("double") / F.lit(100.0).cast("double")).cast("double")
