"""DataFrame transformations over stored readings."""
