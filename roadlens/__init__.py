"""roadlens: connected-vehicle telemetry analytics on Spark.

Reads vehicle-bus (``can``) and position/road (``fcds``) samples from topic
records or stored history, derives per-sample, per-episode, per-trip and
per-road-link measures with DataFrame jobs, and writes result tables.
"""

__version__ = "0.1.0"
