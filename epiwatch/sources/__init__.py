"""Readers for landed tables and for the two message topics."""
