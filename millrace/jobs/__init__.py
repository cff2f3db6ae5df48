"""One-off, daily and incremental jobs that read inputs, apply the plans and publish tables."""
