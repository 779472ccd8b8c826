"""threadmill: manufacturing cost and operations analytics on Spark.

The library turns a fastener plant's ERP extracts, portal click log and landed
web payloads into daily marts, material costs, overhead rates, raw-material
mixes, customer engagement figures and market snapshots.  Every job is a
DataFrame plan; reading and writing stay at the edges (``threadmill.sources``),
reusable column and table operators live in ``threadmill.functions`` and
``threadmill.operators``, the business jobs in ``threadmill.plans`` and the
incremental click jobs in ``threadmill.streaming``.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
