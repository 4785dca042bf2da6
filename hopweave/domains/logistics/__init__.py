"""Warehouse inventory and delivery routing.

Input: `logistics_locations`, `logistics_distances` (directed legs between locations), `logistics_inventory` (product
lots) and `logistics_customers`.
"""
