"""The daily pipeline across all domains: input validation and report refresh."""
