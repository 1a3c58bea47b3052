"""Readers and writers for labelled tables and keyed message topics."""
