"""Column helpers: date keys, exact money and ratio arithmetic, code normalisation."""
