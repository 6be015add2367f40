"""Manual review of product matches: throughput, accuracy and audits."""
