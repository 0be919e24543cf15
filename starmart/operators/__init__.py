"""DataFrame-to-DataFrame building blocks of the mart's jobs."""
