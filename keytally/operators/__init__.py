"""DataFrame-to-DataFrame steps that the jobs and queries are built from."""
