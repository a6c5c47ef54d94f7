"""sparkworks: DataFrame-in, DataFrame-out analytics jobs on Spark.

The package is organised by role:

* ``sources``   - loaders that turn raw tables and text files into typed DataFrames,
                  with malformed input routed to quarantine tables.
* ``functions`` - column expressions (text normalisation, tokenising, keyed random
                  draws, vector math) that stay inside Spark's JVM engine.
* ``operators`` - reusable relational operators: set algebra, global indexing,
                  dataset splits, graph analysis, features, models and metrics.
* ``plans``     - the named jobs; each takes ``(spark, data_dir)`` and composes the
                  operators over the tables found in ``data_dir``.
* ``streaming`` - Structured Streaming jobs over the post feed.
"""

from sparkworks.session import build_session, checkpoint_root, scratch_path

__all__ = ["build_session", "checkpoint_root", "scratch_path"]
