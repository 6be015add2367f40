"""Supplier rebates: the operations view, status reports and underlying claims."""
