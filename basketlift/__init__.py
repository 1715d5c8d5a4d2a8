"""Retail campaign analytics on Spark: data profiles, client features, uplift models and ranking metrics."""

from basketlift.campaign import Campaign
from basketlift.settings import ColumnNames, FileNames, Settings

__all__ = ["Campaign", "ColumnNames", "FileNames", "Settings"]
