"""K-means, Ward and density-based clustering, with silhouette scores for comparing their results."""
