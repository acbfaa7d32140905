"""Building blocks that stay parallel under heavy key skew.

They are independent of the margin logic: a skew-resistant lookup join, ranks and running sums over groups of
any size, mergeable sketches, graph algorithms, and fuzzy matching by edit distance.
"""
