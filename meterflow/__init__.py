"""meterflow: Spark-native analytics for fleets of electricity meters.

Subpackages
-----------
sources         declared schemas, table readers and the cleaning/ingest of raw deliveries
functions       column expressions (time buckets, NaN handling, calendar features)
operators       DataFrame -> DataFrame building blocks (resampling, features, splits, profiles, metrics)
plans           power-reservation policies (offline, online, horizon) and their costs and selection
models          load-forecasting models fitted across the whole fleet
disaggregation  estimating one appliance's power from the whole-house signal
streaming       Structured Streaming versions of the incremental jobs
jobs            end-to-end jobs that read a folder of tables and return a result DataFrame
"""

__version__ = "0.1.0"
