"""tablero: monthly business, product and customer-experience KPIs on Spark.

Every metric is a plain ``DataFrame -> DataFrame`` function built from Spark's
own operators, so Catalyst can push filters into the Parquet scans, prune
columns and plan the shuffles.  The layers are:

``functions``  column expressions (text folding, lenient parsing, rounding rules)
``operators``  reusable relational pieces (shares, top-k, dimension joins, quantiles)
``sources``    readers for the fact tables, survey archives and sinks
``plans``      the metrics themselves, one function per report card
``streaming``  incremental versions of the metrics over streaming sources
"""

from tablero.period import Period

__all__ = ["Period"]
