"""Generic DataFrame operators, parameterized by column name, with no racing-specific logic."""
