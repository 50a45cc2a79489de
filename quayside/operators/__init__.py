"""Generic DataFrame transformations, independent of any specific source or table."""
