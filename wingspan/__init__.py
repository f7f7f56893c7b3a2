"""Fleet predictive maintenance on Spark.

The package turns raw aircraft inputs (flight sensor files, daily utilization
extracts and the maintenance log) into one feature row per aircraft and day,
labels each day by whether an unscheduled maintenance event of a chosen
subsystem starts within a horizon, and trains, evaluates, saves and applies a
decision-tree classifier with ``pyspark.ml``.

Layout:

* ``sources``   - table readers and writers (Parquet extracts, raw CSV folders,
  JDBC, the stored-means archive, LIBSVM text).
* ``functions`` - column expressions (file-name parsing, line parsing,
  exact rounding, repeatable key hashes).
* ``operators`` - DataFrame -> DataFrame transformations.
* ``ml``        - the classification pipeline, metrics and model studies.
* ``plans``     - end-to-end jobs that read a source folder and return results.
* ``streaming`` - Structured Streaming and incremental merge jobs.
"""

from wingspan.settings import ForecastParams

__all__ = ["ForecastParams"]
