"""Sources and sinks: landed CSV/JSON/Parquet files, telemetry captures and stored tables."""
