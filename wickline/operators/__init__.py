"""Transformations of ticks, bars, features and published predictions, for any number of symbols."""
