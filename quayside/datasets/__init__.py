"""Dataset-specific schemas, business rules and derived tables."""
