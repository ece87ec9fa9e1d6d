"""Multi-step plans: the classifier, the run store jobs and the end-to-end analysis."""
