"""Data quality for OCR-extracted receipt lines: invalid amounts and lines with no product match."""
