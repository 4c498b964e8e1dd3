"""Pure DataFrame transforms, grouped by layer. None of them reads or writes storage."""
