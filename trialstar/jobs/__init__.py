"""Runnable jobs over a warehouse folder.

Each job takes ``(spark, root)``: ``root`` holds ``registry_pages``, the nine
``stg_*`` tables, ``load_batches`` and ``holiday_calendar``.  Parameters
(run date, run timestamp, thresholds) are keyword arguments whose defaults
are those of the nightly run described in :mod:`trialstar.jobs.params`.
Jobs that write tables put them in a fresh folder under the session's
``spark.checkpoint.dir`` and return what they wrote, read back.
"""
