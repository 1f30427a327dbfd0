"""USD valuation of traded volume, and the reports built on it."""
