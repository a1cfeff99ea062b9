"""Card-transaction risk analytics on Spark.

Validation, cleaning, profiling, feature engineering, class balancing, model
training and evaluation, drift checks, batch and stream scoring, and service
monitoring, written as DataFrame / Spark SQL / MLlib / Structured Streaming jobs.
"""

__version__ = "0.1.0"
