"""Analytics over money transfers between bank accounts, on Spark.

Batch jobs read the stored transfer history, the account table and the raw
records of the transfer topic; streaming jobs keep the same results current
from the topic.  Everything is built from DataFrame operations.
"""

__version__ = "0.1.0"
