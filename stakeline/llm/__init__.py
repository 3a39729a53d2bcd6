"""Training corpus preparation: filtering, deduplication, mixing and sharding.

Nothing else in the library depends on this package.
"""
