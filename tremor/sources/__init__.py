"""Reading and writing tables, feed responses and GeoJSON."""
