"""tagbrew: member analytics for a delivery shop, written as Spark DataFrame jobs.

The library turns the shop's warehouse tables (members, orders, order lines,
coupons, deliveries, feedback, app events and search logs) into:

* one wide profile per member, published as a versioned table (``operators.profile``,
  ``sources.store``);
* audiences selected by tags and exported as text (``functions.tags``,
  ``operators.audience``);
* dashboard metrics: demographics, engagement, week-on-week volume, coupon expiry,
  growth and the conversion funnel (``operators.dashboard``);
* search-log statistics (``operators.search_stats``);
* further analyses of the same tables (``operators.insights``, ``operators.models``);
* streaming versions of the counting jobs (``streaming``).

Every operator is a plain function from DataFrames to a DataFrame built from Spark
built-ins, so Catalyst can prune columns, push filters into the Parquet scan and plan
partial aggregation. ``plans`` wires the operators to table folders.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

#: Library version; part of the key of every job folder, so stored state (stream
#: checkpoints, published tables) of one version is never resumed by another.
__version__ = "0.1.0"
