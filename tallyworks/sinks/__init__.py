"""Writers: delimited text lines, per-source folders and SequenceFiles."""
