"""DataFrame-to-DataFrame operators of link analysis."""
