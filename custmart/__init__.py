"""Daily preparation of a store card's customer and account data on Spark.

The package builds three batch jobs out of small DataFrame operators:

* the lake load, which stores one Parquet snapshot per named extract;
* the account mart, a monthly view with one row per invoice due this month;
* the customer feed, a keyed list of newly registered customers for a CRM queue.

Everything is expressed with Spark built-ins so that Catalyst can prune columns,
push filters into the Parquet scan and choose join strategies at run time.
"""

from custmart.config import RunParams

__all__ = ["RunParams"]
