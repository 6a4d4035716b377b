"""Readers: line tables, folders of text files, SequenceFiles and the log generator."""
