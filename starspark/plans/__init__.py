"""Storage, the two-phase refresh and the named jobs built on them."""
