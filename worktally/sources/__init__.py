"""Readers for tracker exports and writers for workbooks and stored tables."""
