"""Readers and writers for the lake's tables, lake exports and temporary storage."""
