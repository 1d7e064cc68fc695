"""Machine learning on the link graph: spam, traffic and topic models, link prediction and embeddings."""
