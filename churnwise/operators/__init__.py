"""DataFrame-to-DataFrame jobs: analytics, calendars, quality checks, loaders and models."""
