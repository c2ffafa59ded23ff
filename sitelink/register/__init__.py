"""Cleaning, auditing, enrichment and entity resolution for the company register."""
