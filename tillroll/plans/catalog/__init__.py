"""Build and deduplicate the product catalog from a web scrape and a vendor feed."""
