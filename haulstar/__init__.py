"""Freight and fleet analytics on PySpark.

The package turns raw landed freight files into a typed, deduplicated silver layer, gates every
load on data-quality checks, builds a star schema with business measures and finance marts, and
turns vehicle telemetry into alerts and live fleet state. Every operator is a plain function over
DataFrames, so Catalyst plans each job as a whole.
"""

from haulstar.session import build_session, work_root

__all__ = ["build_session", "work_root"]
