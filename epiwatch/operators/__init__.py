"""DataFrame-to-DataFrame operators of the health-signal jobs."""
