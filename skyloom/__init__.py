"""skyloom: a Spark-native pipeline for military ADS-B telemetry.

Raw JSON poll snapshots land as rows of a ``snapshot_files`` table
(``file_name``, ``landed_at``, ``body``).  The pipeline validates every
aircraft report, quarantines unreadable files, deduplicates reports into
per-aircraft tracks, derives motion features, labels class and region, loads a
star schema idempotently and answers reports over it.  Every stage is a
``DataFrame -> DataFrame`` function built from Spark's own expressions so that
Catalyst and the cluster do the work.
"""

__version__ = "0.1.0"
