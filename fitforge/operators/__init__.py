"""DataFrame -> DataFrame steps shared by the pipelines."""
