"""Validation, flattening and change history for landed API responses."""
