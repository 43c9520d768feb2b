"""Models trained on orders. Predictive models take a cutoff and never train on data after it."""
