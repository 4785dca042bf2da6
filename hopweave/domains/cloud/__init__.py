"""Cloud inventory analysis: access, privileges and internet exposure.

Input: the CSV tables defined in `inventory`.
"""
