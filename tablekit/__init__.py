"""tablekit: query and maintenance jobs for large relational tables on Spark.

Operators live in ``tablekit.operators`` (plain functions over DataFrames),
table access and writers in ``tablekit.sources``, scalar helpers in
``tablekit.functions``, the retail jobs built from them in ``tablekit.plans``
and the continuous change-feed job in ``tablekit.streaming``.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
