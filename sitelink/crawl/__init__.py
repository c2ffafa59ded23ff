"""Crawl processing: select and fetch archives, extract pages and track changes over time."""
