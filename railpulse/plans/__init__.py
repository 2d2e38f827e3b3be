"""Job plans: ingest, backfill, overwrite, reconcile and resume; model views; runnable jobs."""
