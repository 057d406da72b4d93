"""Scorecards and analyses over the models. Every rate is a ratio of sums, never a mean of rates."""
