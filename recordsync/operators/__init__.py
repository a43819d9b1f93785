"""Reusable table operators.  Keys and columns are arguments; no operator
knows about HR or sales."""
