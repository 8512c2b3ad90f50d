"""DataFrame transformations.

Most take ``keys``, the columns that identify a series or group. Empty keys treat the whole table as one group.
Rows with a null key are excluded from all groups.
"""
