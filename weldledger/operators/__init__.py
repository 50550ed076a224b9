"""DataFrame-in, DataFrame-out transformations that chain with ``df.transform``."""
