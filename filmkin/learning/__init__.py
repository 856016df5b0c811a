"""Models trained on the catalog: classifiers, clustering, topic models and embeddings."""
