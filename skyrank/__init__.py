"""Session ranking analytics on Spark.

Operators are plain ``DataFrame -> DataFrame`` functions grouped by area:

* ``skyrank.sources``   -- table readers, stage writers, work folders
* ``skyrank.functions`` -- Column helpers (average rank, quantile bins, hashing, parsing)
* ``skyrank.operators`` -- encoding, features, segmentation, profiling, selection,
  ranking and evaluation operators
* ``skyrank.plans``     -- runnable jobs that read the tables of a data folder
* ``skyrank.streaming`` -- incremental scoring of newly arriving option files
"""

from skyrank.session import get_session

__all__ = ["get_session"]
