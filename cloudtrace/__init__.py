"""cloudtrace: turn the operational records of an OpenStack cloud into anonymised workload traces on Spark.

Two traces come out of the library:

* the **instance trace**: one row per finished step of an action on an instance (what ran where, and for
  how long);
* the **machine trace**: a cleaned CREATE / UPDATE / DELETE / ENABLE / DISABLE log per physical host.

Inputs are change logs (one Parquet dataset per source table, with a JSON row image per change), daily
snapshots, SQL dump files, stored API listings or live relational tables. Every step is a
``DataFrame -> DataFrame`` function built from Spark's own expressions, joins, aggregates and windows.
"""

from cloudtrace.settings import TraceSettings

__all__ = ["TraceSettings"]
