"""strata: a sales warehouse built from reusable Spark DataFrame operators.

Raw CRM and ERP extracts land in a bronze layer, are cleaned into a silver
layer, and are joined into a gold star schema (two dimensions and a sales fact)
that data-quality checks and analytics read.  Every step is a function from
DataFrames to a DataFrame made of Spark's built-in functions, so Catalyst plans
it and the same code runs on a laptop or a cluster.

Sub-packages:

* ``strata.functions``: column expressions (trimming, code decoding, dates,
  amount repair).
* ``strata.sources``: declared schemas, extract readers and schema conformance.
* ``strata.operators``: generic DataFrame operators (cleansing, windows, joins,
  quality rules, change feeds, estimates).
* ``strata.plans``: the warehouse itself: silver and gold builds, checks,
  analytics, history, change-feed jobs and the layer loads.
* ``strata.streaming``: Structured Streaming jobs over the sales change feed.
* ``strata.jobs``: each job as a function of (spark, folder of raw tables).
"""

__version__ = "0.1.0"
