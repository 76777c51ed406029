"""tillwise: retail sales analytics on Spark.

The library turns raw point-of-sale lines and their customer, store and staff
dimensions into a clean sales fact, a star-joined enriched fact, two line-level
data marts and the monthly customer and incentive reports, plus audits,
rankings, trends and retention work built on them.  Every transformation is a
lazy ``DataFrame -> DataFrame`` function made of built-in Spark expressions, so
Catalyst and adaptive execution plan the work at any scale.
"""

__all__ = ["session", "schemas"]
