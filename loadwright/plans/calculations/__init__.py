"""Quote calculations: from one JSON document per save to a wide table with a column per input."""
