"""Column expressions: parsing, formatting and the rules that define a late or cancelled flight."""
