"""tickwise: market tick analytics on Spark.

Raw exchange frames and message-bus records become deduplicated, day-partitioned
tick tables; windowed VWAP, volume, volatility and bid-ask spread metrics are
computed in batch or on a stream; anomaly flags feed dashboard reports and alert
rules; and alerts reach subscriber groups as notification tables.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark
SQL expressions, so Catalyst plans, prunes and pushes down the whole job.
"""

__version__ = "0.1.0"
