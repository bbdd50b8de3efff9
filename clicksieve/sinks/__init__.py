"""Output sinks: Parquet tables with idempotent writes, and external key-value stores."""
