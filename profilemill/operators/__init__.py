"""DataFrame transforms that are independent of any source or sink."""
