"""Readers and writers for input tables, published tables, sheets and scratch space."""
