"""Tree classifiers on the training rows: forest, single tree and boosted stumps."""
