"""Models trained on the extracts. Predictive models are evaluated on holdout data."""
