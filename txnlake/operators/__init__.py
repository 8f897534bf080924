"""DataFrame-to-DataFrame building blocks of the lake's jobs."""
