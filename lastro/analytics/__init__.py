"""Analytics built on the Silver layer.

Each analysis is available as a DataFrame transformation and as a job that takes a SparkSession and either
a lakehouse root or a Bronze location.
"""
