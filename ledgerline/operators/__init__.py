"""DataFrame-to-DataFrame building blocks; no operator writes or collects."""
