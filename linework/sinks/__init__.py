"""Writers and readers for the tab-separated text layout of the batch jobs."""
