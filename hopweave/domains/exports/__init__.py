"""Load folders of CSV exports as typed tables."""
