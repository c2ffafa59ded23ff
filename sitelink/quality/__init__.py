"""Data quality: constraint checks, their results, and statistics for sizing and monitoring."""
