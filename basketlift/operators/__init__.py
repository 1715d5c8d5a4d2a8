"""Analyses implemented as DataFrame transformations. Inputs must use the standard column names."""
