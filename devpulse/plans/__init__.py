"""Analyses and load pipelines, as DataFrame-to-DataFrame functions."""
