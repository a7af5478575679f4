"""DataFrame operators. Each takes DataFrames and column names and returns a
DataFrame; nothing here collects data to the driver beyond model-sized
results (centroids, category labels, tree nodes)."""
