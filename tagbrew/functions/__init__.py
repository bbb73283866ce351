"""Column-level building blocks: tag predicates, calendar helpers and time arithmetic."""
