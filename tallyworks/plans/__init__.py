"""End-to-end jobs: DataFrame plans plus file-to-file entry points."""
