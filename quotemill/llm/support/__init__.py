"""Shared operator utilities: text arrays, block processing, sampling and intermediate tables."""
