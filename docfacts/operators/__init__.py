"""Operators: page classification, rule extraction, record shaping and table repair."""
