"""Readers and writers for event files, shop tables, feature tables and models."""
