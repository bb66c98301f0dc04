"""Small-area demographic estimation on Spark.

Census counts reported for block groups and tracts are spread onto land
parcels in proportion to their housing units, parcels are assigned to
neighbourhood polygons with a distributed spatial join, and the parcel
shares are rolled up into yearly counts, percentages and population density.
Further jobs publish, list and read back the results as xz-compressed CSV
files, and catalog the datasets' citation metadata.

Every step is a DataFrame -> DataFrame function, so the same plan serves
one county or a whole country.
"""

from dasymetry.config import MeasureConfig, DEFAULT_CONFIG

__all__ = ["MeasureConfig", "DEFAULT_CONFIG"]
