"""Declarative data model: table schemas for each layer, lookup codes and feed validation rules."""
