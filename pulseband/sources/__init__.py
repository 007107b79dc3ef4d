"""Readers for the input tables and writers for the tables that jobs maintain."""
