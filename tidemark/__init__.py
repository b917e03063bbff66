"""tidemark: a layered (landing -> bronze -> silver -> gold) transaction pipeline on Apache Spark.

Every transform is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst can prune, push down and code-generate the whole plan.
Only sinks, the stream runner and the quality gate's verdict trigger Spark actions.
"""

__version__ = "0.1.0"
