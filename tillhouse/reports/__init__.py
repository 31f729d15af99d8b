"""Measures and reports over the warehouse layers, implemented as DataFrame transformations."""
