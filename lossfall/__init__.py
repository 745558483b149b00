"""lossfall: weekly regional-fulfilment loss waterfall and retail supply reports on Spark.

The library is a set of DataFrame -> DataFrame operators (``lossfall.operators``), column
helpers (``lossfall.functions``), readers and writers (``lossfall.sources``), the report jobs
composed from them (``lossfall.plans``) and the streaming jobs (``lossfall.streaming``).
"""

__version__ = "0.1.0"
