"""Warehouse models, reports and the end-to-end jobs built from them."""
