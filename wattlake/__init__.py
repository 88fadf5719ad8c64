"""wattlake: building-sensor analytics on Spark.

Turns broker records of building sensors (temperatures, energy and water
sub-meters, cumulative main meters, motion) into typed readings, sets late
and closed-day readings aside, reduces every sensor to one value per day by
its catalogue rule, and reconciles main meters against sub-meters to show
unaccounted energy and water. The same logic runs as batch jobs over tables
and as Structured Streaming jobs over topics.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
