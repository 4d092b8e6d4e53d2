"""Rerunnable batch jobs that move data between lake zones and maintain their datasets."""
