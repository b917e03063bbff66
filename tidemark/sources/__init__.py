"""Readers for landing files and helpers for the layer tables."""
