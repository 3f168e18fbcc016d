"""Job entry points that read from and write to storage: ingest, refresh, train, retrain and serve."""
