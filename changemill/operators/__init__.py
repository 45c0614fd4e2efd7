"""DataFrame transformations shared by the batch and streaming jobs.

None of them shuffles all rows of a key into one task, because a skewed key may account for a large part of a table.
"""
