"""Job output storage: idempotent writes to Parquet, JSON Lines and CSV folders."""
