"""Runnable jobs: each takes a session and the folder holding the shop tables
(one ``<table>.parquet`` per table) and returns the result as a DataFrame.

Jobs that publish or export (profile refresh, merge, audience export, document store,
validation, streams) write below the shared folder named by ``spark.checkpoint.dir``
and return a DataFrame over what they stored.
"""

import datetime as dt

#: The shop's reporting day ("today") for the stored tables.
AS_OF = dt.date(2019, 11, 30)
