"""Cleaning, filtering and metric computations, each a DataFrame-to-DataFrame function."""
