"""Default parameters of a nightly run.

The feed lands pages from 2025-09-01 to 2025-10-31; the nightly model run for
the last landed day starts the next morning.
"""

from datetime import date, datetime, timezone

RUN_DATE = date(2025, 10, 31)
RUN_TS = datetime(2025, 11, 1, 6, 0, 0, tzinfo=timezone.utc)
NEW_BATCH_ID = 2001
