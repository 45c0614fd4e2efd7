"""Audit and analytics reports. Each takes DataFrames from one lake layer and returns its results."""
