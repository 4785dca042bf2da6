"""A drug knowledge graph: vocabularies, products, targets and adverse events.

Input: the CSV tables defined in `tables`.
"""
