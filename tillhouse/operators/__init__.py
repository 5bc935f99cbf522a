"""Domain-agnostic DataFrame operators that distribute skewed keys across tasks."""
