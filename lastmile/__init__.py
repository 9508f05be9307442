"""Delivery-operations analytics on Spark.

Raw trip and return sheets are landed as Bronze, cleaned and typed into
Silver, and summarised into Gold KPI tables, a calendar dimension and a trip
fact table.  Everything is expressed as DataFrame transformations so Catalyst
can prune, push down and pipeline the work.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
