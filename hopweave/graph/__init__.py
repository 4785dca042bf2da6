"""Property graphs defined over tables, with pattern matching, path search and whole-graph algorithms."""
