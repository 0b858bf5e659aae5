"""modelyard: model training, evaluation, scoring and audit jobs on Spark.

The package turns raw census-style records, landed image files, scoring
requests, entity writes and run-tracking events into cleaned tables, Spark ML
models, evaluation metrics, scored results and audit trails.  Every job is a
DataFrame plan; Python runs inside tasks only for byte formats Spark cannot
decode itself (PNG, zip, gzip IDX).

Layout:

- ``sources``: readers for tables, CSV, request payloads, landed files.
- ``functions``: column expressions and small per-value decoders.
- ``operators``: DataFrame-to-DataFrame building blocks (features, metrics,
  images, entities, runs, scoring).
- ``plans``: whole jobs, each a function of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of scoring and run metrics.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions of this package run inside Spark tasks (Arrow-batched decoders,
# stream batch handlers).  Pickling them by value means executors need not have
# the package installed to run them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
