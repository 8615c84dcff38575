"""flightops: flight-operations analytics on Apache Spark.

The package turns raw on-time flight records into UTC-aligned legs, derives
aircraft, event, dependency, weather and telemetry tables, predicts how far
each late event pushes delay onto the same aircraft's later flights, and
trains and evaluates a classifier of cascading delays.  Every public function
takes and returns Spark DataFrames; nothing is pulled to the driver except
small, bounded results such as model vocabularies and coefficient vectors.
"""

__version__ = "0.1.0"
