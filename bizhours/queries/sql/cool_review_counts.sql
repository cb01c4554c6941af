SELECT * FROM cool_counts
