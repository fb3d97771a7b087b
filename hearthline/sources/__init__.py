"""Readers and writers for plant tables and exports, dataset splits, models and reports."""
