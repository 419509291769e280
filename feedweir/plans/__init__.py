"""Declarative feed and table schemas used by the operators."""
