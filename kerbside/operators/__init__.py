"""Generic DataFrame operators. Column names are arguments, so none depends on the taxi schema."""
