"""Metric monitoring and anomaly alerting on Spark.

Actions are aggregated into 15-minute time series. Each value is compared with an interquartile range (IQR)
band, and values outside the band raise alerts. See the README for an overview of the packages.
"""
