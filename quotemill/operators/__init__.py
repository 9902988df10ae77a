"""Functions from DataFrames to DataFrames. They touch no files, and only model fits run jobs.

Raw rows can pile up on one symbol or one day without limit, so every operator on raw rows
reduces them before it shuffles. After cleaning, a series has at most one row per calendar day;
only then are windows by symbol, pair or basket member used.
"""
