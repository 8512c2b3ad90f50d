"""Text corpus preparation for language model training: filtering, deduplication, packing and sharding.

``jobs`` applies each operator to the tables in a data directory. The rest of the library does not depend on this
subpackage.
"""
