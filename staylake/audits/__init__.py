"""Read-only audits of feed deliveries and of the output of the incremental jobs."""
