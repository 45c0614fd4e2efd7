"""Predictive models built on the silver tables. Models that take a cutoff date train only on orders before it."""
