"""DataFrame-to-DataFrame jobs: extract, profiling, delivery, incremental and history."""
