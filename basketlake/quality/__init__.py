"""Data quality checks, gates and audits. Each check returns a DataFrame of results for the caller to act on."""
