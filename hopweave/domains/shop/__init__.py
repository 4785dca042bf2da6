"""Online marketplace analytics: customers, sellers, orders and reviews.

Input: the CSV tables declared in `tables`.
"""
