"""payrisk: payment-fraud signals, reports and models as Spark DataFrame jobs.

Subpackages:

* ``sources``    declared schemas, table readers and writers
* ``functions``  Column builders (time parsing, text tokens, country policies)
* ``operators``  DataFrame-to-DataFrame operators (per-user features, encoding,
                 quantiles, densities, ranking, splits, preprocessing, models)
* ``plans``      whole jobs over a folder of input tables
* ``streaming``  continuous and incremental versions of the feature jobs
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
