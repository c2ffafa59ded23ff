"""Link pages to companies by exact and fuzzy name matching, and report on the links."""
