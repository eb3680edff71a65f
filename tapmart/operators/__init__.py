"""Generic DataFrame transformations with no transit-specific logic."""
