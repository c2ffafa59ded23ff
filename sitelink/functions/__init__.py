"""Column expressions for URLs, company names, business numbers, dates, text and HTML."""
