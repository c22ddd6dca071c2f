"""Warehouse models as DataFrame transformations: staging, orders, customers, products and reports."""
