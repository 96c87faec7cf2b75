"""zonecast: hourly zone demand tables and forecasts from raw trip records, on Spark.

Subpackages:
  sources    scans of landed trip files, the clean trip table and report sinks
  operators  cleaning, audit, panel, features, splits, scoring and reports
  functions  column expressions: time fields, rank statistics, hash sampling
  models     feature transformers, regressors and distributed neural trainers
  streaming  watermarked hourly zone counts over arriving trip files
  plans      the batch and streaming flows, one function per job
"""

__version__ = "0.1.0"
