"""Readers for the delivered inputs: sales feed lines and register CSV."""
