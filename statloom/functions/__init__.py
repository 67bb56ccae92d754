"""Column expressions that standardise values: numbers, dates, names, quantities, ids and cells."""
