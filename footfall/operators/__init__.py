"""DataFrame transformations: flattening, dimensions, sessions, joins and measures."""
