"""Daily call-centre agent scorecards on Apache Spark.

The package selects the active call centres ("tenants") from a registry,
reads their dialer call and agent-activity logs, and computes one scorecard
row per agent and day: six call counts, average wait and hours on the
dialer. Supporting operators audit the registry, the logs and the load, label
report books, and keep a partitioned history table.

Every public function takes and returns Spark DataFrames; I/O happens only at
the edges (:mod:`dialmetrics.sources`, :mod:`dialmetrics.sinks`).
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
