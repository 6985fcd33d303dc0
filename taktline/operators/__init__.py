"""Plant business logic as DataFrame transformations. Operators do not publish tables or reports."""
