"""tabprep: tabular data preparation and model selection as Spark DataFrame jobs.

The package is organised by layer:

* ``sources``   - readers, writers and the keyed/clustered table layouts;
* ``functions`` - column expressions (seeded uniforms, rounding, text cleanup);
* ``operators`` - reusable ``DataFrame -> DataFrame`` operators (cleaning,
  profiling, ranking, sampling, nested documents, HTML extraction, features,
  models and evaluation);
* ``plans``     - end-to-end jobs for each dataset, each a function of
  ``(spark, data_dir)`` returning a DataFrame;
* ``streaming`` - Structured Streaming versions of the incremental loads.
"""

__version__ = "0.1.0"
