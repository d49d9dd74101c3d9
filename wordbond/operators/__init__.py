"""DataFrame-to-DataFrame operators of the collocation pipeline."""
