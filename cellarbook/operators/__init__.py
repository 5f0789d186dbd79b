"""Generic DataFrame operators with no shop- or export-specific logic."""
