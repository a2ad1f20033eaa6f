"""Generic DataFrame operators, independent of the health data model."""
