"""Column expressions: file-name and line parsing, exact rounding, repeatable draws."""
