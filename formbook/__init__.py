"""Spark jobs that compute team form, matchup features and win forecasts from basketball feeds."""

__version__ = "0.1.0"
