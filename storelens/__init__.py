"""storelens: shop analytics on Spark.

Turns a shop's raw feeds (app logs, the order database's change log and
warehouse sale tables) into daily active devices, order revenue and a
keyword sale search, as DataFrame jobs that run the same way over a batch
table or a stream.
"""

__version__ = "0.1.0"
