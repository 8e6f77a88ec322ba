"""Jobs that prepare accident photos, train damage classifiers and score photos with them."""
