"""CLI entry point for `python -m sitelink` and spark-submit."""

from sitelink.cli import main

raise SystemExit(main())
