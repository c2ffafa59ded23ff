"""Readers and writers: crawl indexes, web archives, register files, folders, the catalog and databases."""
