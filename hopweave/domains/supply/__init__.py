"""Supply chain analytics: suppliers, parts, orders and customers.

Input: tables in the TPC-H benchmark schema.
"""
