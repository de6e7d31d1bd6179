"""Domain-agnostic DataFrame operators: merges, id generation, SCD Type 2, running aggregates and graphs."""
