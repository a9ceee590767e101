"""Churn, billing and revenue analytics for subscription businesses, built on PySpark.

``plans`` and ``streaming`` contain the runnable jobs. They are built from ``operators`` and
``models`` (DataFrame transformations), ``functions`` (column expressions) and ``sources``
(schemas, readers and writers).
"""

from churnledger.session import build_session
from churnledger.sources.tables import Tables

__all__ = ["Tables", "build_session"]
