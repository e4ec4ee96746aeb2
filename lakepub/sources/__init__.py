"""Data sources for feature jobs: the raw lake, its cleansed cache and the shared cohort."""
