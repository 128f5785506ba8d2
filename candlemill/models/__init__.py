"""Fitting, scoring and versioning of the return forecasters."""
