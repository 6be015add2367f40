"""Generic DataFrame operators with no receipt or rebate business logic.

All operators assume that keys may be heavily skewed.
"""
