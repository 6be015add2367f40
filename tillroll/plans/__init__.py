"""Business logic, organized by domain.

In each domain, `jobs` contains the entry points that read a data directory and persist any required output.
The other modules are DataFrame transformations, and `sql` provides reference SQL implementations for testing.
"""
