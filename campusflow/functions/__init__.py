"""Column expressions: key casts, safe arithmetic and the business rules."""
