"""Composed jobs, runtime sizing decisions and the registered queries."""
