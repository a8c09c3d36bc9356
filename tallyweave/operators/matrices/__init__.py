"""Operators on matrices stored as sparse ``(i, j, v)`` cells or as dense tiles."""
